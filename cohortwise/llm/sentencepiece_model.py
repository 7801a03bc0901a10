"""SentencePiece models run by the tokenizers library.

The model file is a protobuf message. Its pieces, scores and normaliser settings
are read here and rebuilt as a ``tokenizers.Tokenizer``, which encodes batches on
several threads and gives the same piece numbers as the sentencepiece library.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE = "▁"
# Numbers that the public sentencepiece_model.proto gives to fields and kinds.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
UNKNOWN, USER_DEFINED, UNUSED, BYTE = 2, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        if byte < 128:
            return value, at
        shift += 7


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and raw value of every field of a protobuf message."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        kind = tag & 7
        if kind == 0:
            value, at = _varint(data, at)
        else:
            size, at = _varint(data, at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at:at + size], at + size
        yield tag >> 3, value


def _pieces(messages: list[bytes]) -> list[tuple[str, float, int]]:
    found = []
    for message in messages:
        own = dict(fields(message))
        found.append((own[1].decode(), struct.unpack("<f", own.get(2, bytes(4)))[0], own.get(3, 1)))
    return found


def _normalizer(spec: dict) -> normalizers.Normalizer:
    """Character map, white-space clean-up and the marker for spaces, as far as the model has them."""
    steps = []
    if spec.get(2):
        steps.append(normalizers.Precompiled(spec[2]))
    if spec.get(4, 1):
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.get(3, 1):
        steps.append(normalizers.Prepend(SPACE))
    steps.append(normalizers.Replace(" ", SPACE))
    return normalizers.Sequence(steps)


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Pairs of pieces that make a piece; the piece with the higher score merges first."""
    ids = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind not in (UNKNOWN, BYTE, UNUSED, 3)}
    ranked = sorted(ids, key=lambda piece: (-pieces[ids[piece]][1], ids[piece]))
    return [(piece[:cut], piece[cut:]) for piece in ranked for cut in range(1, len(piece))
            if piece[:cut] in ids and piece[cut:] in ids]


class Codec:
    """Encodes and decodes texts with one model file.

    Where no piece of the vocabulary reaches over the start of a word, words are
    independent: each different one is encoded once, in blocks that the library
    spreads over its threads, and remembered, up to ``REMEMBERED`` of them. A block
    is also decoded again and encoded by the sentencepiece library; words that differ
    in either check mark their texts. Other models encode whole texts, checked alike.
    """

    REMEMBERED = 500_000
    BLOCK = 2_000

    def __init__(self, path: str):
        with open(path, "rb") as file:
            parts: dict[int, list] = {}
            for number, value in fields(file.read()):
                parts.setdefault(number, []).append(value)
        pieces = _pieces(parts[PIECES])
        trainer = dict(fields(b"".join(parts.get(TRAINER, []))))
        spec = dict(fields(b"".join(parts.get(NORMALIZER, []))))
        unknown = next(i for i, piece in enumerate(pieces) if piece[2] == UNKNOWN)
        fallback = any(kind == BYTE for _, _, kind in pieces)
        if trainer.get(3, UNIGRAM) == UNIGRAM:
            model = models.Unigram([(piece, score) for piece, score, _ in pieces], unknown, fallback)
        elif trainer[3] == BPE:
            model = models.BPE({piece: i for i, (piece, _, _) in enumerate(pieces)}, _merges(pieces),
                               unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
        else:
            raise ValueError("only unigram and BPE models are supported")
        self.tokenizer = Tokenizer(model)
        own = [piece for piece, _, kind in pieces if kind == USER_DEFINED]
        self.tokenizer.add_tokens([AddedToken(piece, normalized=False) for piece in own])
        self.tokenizer.decoder = decoders.Sequence(
            [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.prefixed = bool(spec.get(3, 1))
        self.plain = self.prefixed and not spec.get(2) and not spec.get(4, 1)
        self.normalizer = _normalizer(spec)
        self.independent = not own and not any(SPACE in piece.lstrip(SPACE) for piece, _, _ in pieces)
        if self.independent:
            self.tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+"), "merged_with_next")
        self.cut = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if self.independent else "(?s).+").findall
        self.opens_word = np.array([piece.startswith(SPACE) for piece, _, _ in pieces])
        self.reference = SentencePieceProcessor(model_file=path)
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)
        self.differing: set[int] = set()

    def words(self, text: str | None) -> list[str]:
        """The independent parts of a text after normalisation, with their markers."""
        if not text:
            return []
        if self.plain and self.independent and SPACE not in text:
            words = (SPACE + text.replace(" ", " " + SPACE)).split(" ")
            if SPACE not in words:
                return words
        return self.cut(self.normalizer.normalize_str(text))

    def _learn(self, blocks: list[list[str]]) -> None:
        """Encode, check and remember the words of each block."""
        texts = list(map("".join, blocks))
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        decoded = self.tokenizer.decode_batch(encoded, skip_special_tokens=False)
        plain = [text.replace(SPACE, " ") for text in texts]
        theirs = self.reference.encode([text[self.prefixed:] for text in plain], num_threads=1)
        ids, sizes = [self.ids], [self.sizes]
        for block, own, back, text, other in zip(blocks, encoded, decoded, plain, theirs, strict=True):
            own = np.array(own, np.int32)
            opens = np.flatnonzero(self.opens_word[own]) if len(block) > 1 else np.zeros(1, np.int64)
            same = back == text and other == own.tolist()
            if len(block) > 1 and not (same and len(opens) == len(block)):
                self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
                self._learn([[word] for word in block])
                ids, sizes = [self.ids], [self.sizes]
                continue
            if not same:
                self.differing.add(len(self.rows))
            self.rows.update(zip(block, range(len(self.rows), len(self.rows) + len(block))))
            ids.append(own)
            sizes.append(np.diff(opens, append=len(own)))
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece numbers of all texts in a row, how many each has, and whether it passed the checks."""
        parts = [self.words(text) for text in texts]
        new = set(chain.from_iterable(parts))
        if len(self.rows) + len(new) > self.REMEMBERED:
            self._forget()
        new = sorted(new.difference(self.rows))
        usual = [word for word in new if self.independent and word.rfind(SPACE) == 0]
        self._learn([usual[i:i + self.BLOCK] for i in range(0, len(usual), self.BLOCK)]
                    + [[word] for word in new if not self.independent or word.rfind(SPACE) != 0])
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(parts)), np.int64, counts.sum())
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[rows] - (ends - sizes), sizes) + np.arange(sizes.sum())
        text_ends = np.concatenate(([0], ends))[np.cumsum(counts)]
        passed = np.ones(len(texts), bool)
        if self.differing:
            of_text = np.repeat(np.arange(len(texts)), counts)
            passed[of_text[np.isin(rows, list(self.differing))]] = False
        return self.ids[at], np.diff(text_ends, prepend=0), passed

    def decode(self, ids: list[list[int]]) -> list[str]:
        texts = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [text[1:] if self.prefixed and text[:1] == " " else text for text in texts]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a model file; kept for the life of the process."""
    return Codec(path)
