"""Token counts with a shortcut for words that are one token.

Which strings of a vocabulary encode alone as one token is settled once, by encoding
every entry that ends a word. Words are cut into pre-tokens by the tokenizer's own
rule; those that match a proven string count one, and only the rest goes through the
library's merges. Counts of words are remembered, so a frequent word is cut up once.

The rule applied here belongs to vocabularies that drop white space and lower-case
their input; words outside printable ASCII and Latin-1 letters, or with the mark of a
special token, are left to the library as they are.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortwise.llm.pieces import ship
from cohortwise.llm.scratch import free_name

PLAIN_WORD = regex.compile(r"(?!.*<\|)[!-~À-ÖØ-öø-ÿ]+")
REMEMBERED = 500_000
BLOCK = 2_000


class TokenCounter:
    """Counts the tokens of texts as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        parts = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        patterns = [part["pattern"]["Regex"] for part in parts if part["type"] == "Split" and part["invert"]]
        steps = json.dumps(spec.get("normalizer"))
        # Words are independent only if white space is dropped and nothing else is joined over it.
        self.by_words = len(patterns) == 1 and '"Lowercase"' in steps and spec["model"].get("end_of_word_suffix") is not None
        self.cut = regex.compile(patterns[0]).findall if self.by_words else None
        if self.by_words:
            self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.ends_word[[i for entry, i in spec["model"]["vocab"].items()
                            if entry.endswith(spec["model"]["end_of_word_suffix"])]] = True
        self.single = self._proven(spec["model"]) if self.by_words else frozenset()
        self.known: dict[bytes, int] = {}

    def _merged(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged_parts(self, parts: list[str]) -> list[int]:
        """As ``_merged`` for pre-tokens, put into long texts; a token that ends a word ends its pre-token."""
        blocks = [parts[i:i + BLOCK] for i in range(0, len(parts), BLOCK)]
        counts: list[int] = []
        for block, found in zip(blocks, self.tokenizer.encode_batch_fast([" ".join(b) for b in blocks], add_special_tokens=False)):
            ends = np.flatnonzero(self.ends_word[np.array(found.ids, np.int64)])
            counts += np.diff(ends, prepend=-1).tolist() if len(ends) == len(block) else self._merged(block)
        return counts

    def _proven(self, model: dict) -> frozenset[str]:
        """Vocabulary strings that are one pre-token and encode alone as one token."""
        suffix = model["end_of_word_suffix"]
        entries = [entry for entry in model["vocab"] if entry.endswith(suffix)]
        texts = self.tokenizer.decoder and [self.tokenizer.decode([model["vocab"][entry]]).strip() for entry in entries]
        texts = [text for text in texts or [entry[:-len(suffix)] for entry in entries]
                 if PLAIN_WORD.fullmatch(text) and self.cut(text) == [text]]
        return frozenset(text for text, n in zip(texts, self._merged(texts), strict=True) if n == 1)

    def _learn(self, words: list[bytes]) -> None:
        parts, whole = {}, []
        for word in words:
            text = word.decode()
            if PLAIN_WORD.fullmatch(text):
                parts[word] = self.cut(text.lower())
            else:
                whole.append(word)
        rest = list(set(chain.from_iterable(parts.values())).difference(self.single))
        merged = dict(zip(rest, self._merged_parts(rest), strict=True))
        self.known.update((word, sum(merged.get(part, 1) for part in own)) for word, own in parts.items())
        self.known.update(zip(whole, self._merged([word.decode() for word in whole]), strict=True))

    def count(self, texts: list[str | None]) -> list[int]:
        if not self.by_words:
            return self._merged([text or "" for text in texts])
        words = [text.encode().split() if text else [] for text in texts]
        new = set(chain.from_iterable(words))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
        self._learn(list(new.difference(self.known)))
        return [sum(map(self.known.__getitem__, own)) for own in words]


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, *, text: str = "text", at_once: int = 500) -> DataFrame:
    """All columns of ``docs`` and a last one, ``n_tokens`` (long), for whole texts.

    No begin, end or padding is added and nothing is cut off; special tokens inside a
    text count as the library takes them by default. Null and empty texts have none. If
    the name is taken, underscores are added. ``vocabulary`` is a file on the driver.
    """
    name = ship(docs, vocabulary)

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = counter(SparkFiles.get(name))
        for batch in batches:
            yield pa.array([n for first in range(0, len(batch), at_once)
                            for n in own.count(batch.slice(first, at_once).to_pylist())], pa.int64())

    return docs.withColumn(free_name(docs, "n_tokens"), counted(F.col(f"`{text}`")))
