"""Fill-in-the-middle training texts: a span is cut out of a text and asked for at the end.

Texts stay UTF-8 bytes throughout. The only thing known of their characters is a sparse
index: where each multibyte character stands and how many bytes it has beyond one. A
binary search in it turns byte offsets into code points and back; for text between
two such characters, and for ASCII texts as a whole, that is plain arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.scratch import free_name

SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), 32]] = True
CUT_TYPE = "form string, n long, prefix_chars long, middle_chars long, output binary"


class CharacterIndex:
    """Converts between byte offsets and code points of one UTF-8 text."""

    def __init__(self, data: bytes):
        if data.isascii():
            self.at = self.excess = self.characters = np.zeros(0, np.int64)
        else:
            lead = np.frombuffer(data, np.uint8)
            self.at = np.flatnonzero(lead >= 0xC0)
            lead = lead[self.at]
            self.excess = np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)
            self.characters = self.at - np.concatenate(([0], self.excess[:-1]))
        self.length = len(data) - (int(self.excess[-1]) if len(self.excess) else 0)

    def _before(self, offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Excess bytes of the multibyte characters that start before each offset."""
        found = np.searchsorted(places, offsets)
        return np.where(found > 0, self.excess[found - 1], 0) if len(places) else 0

    def to_characters(self, offsets: np.ndarray) -> np.ndarray:
        """Code points before each byte offset; offsets lie between characters."""
        return offsets - self._before(offsets, self.at)

    def to_bytes(self, points: np.ndarray) -> np.ndarray:
        """Bytes before each code point."""
        return points + self._before(points, self.characters)


def token_ends(data: bytes) -> np.ndarray:
    """Byte offsets at which tokens end: a word with the white space before it, or white space at the end."""
    space = SPACE[np.frombuffer(data, np.uint8)]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and space[-1] else ends


@dataclass(frozen=True)
class MiddleSettings:
    """How texts are cut.

    ``rate``: percentage of texts that are rearranged; ``suffix_first``: of those, the
    percentage whose suffix comes first. ``unit``: ``"words"`` keeps words whole,
    ``"characters"`` may cut anywhere. ``marks`` open the prefix, suffix and middle.
    """

    seed: int = 42
    rate: int = 50
    suffix_first: int = 80
    unit: str = "words"
    marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        # No mark can then arise where the parts of a text meet, so the text can always be rebuilt.
        if len(set(self.marks)) < 3 or any(len(m) < 2 or m[0] in m[1:] or m[0] != self.marks[0][0] for m in self.marks):
            raise ValueError("Marks must differ and share a first character that stands nowhere else in them.")
        if any(a != b and b.startswith(a) for a in self.marks for b in self.marks):
            raise ValueError("No mark may begin with another.")
        if self.unit not in ("words", "characters"):
            raise ValueError(f"Unknown unit: {self.unit}")


def rearrange(data: bytes, dice: tuple[int, int, int, int], settings: MiddleSettings) -> tuple:
    """The fields of CUT_TYPE for one text; ``dice`` are its four random numbers."""
    index = CharacterIndex(data)
    ends = token_ends(data) if settings.unit == "words" else None
    n = len(ends) if ends is not None else index.length
    marks = [mark.encode() for mark in settings.marks]
    if not data or dice[2] % 100 >= settings.rate or any(mark in data for mark in marks):
        return "plain", n, None, None, data
    units = np.sort([dice[0] % (n + 1), dice[1] % (n + 1)])
    if ends is None:
        points, cuts = units, index.to_bytes(units)
    else:
        cuts = np.where(units > 0, ends[units - 1], 0)
        points = index.to_characters(cuts)
    prefix, middle, suffix = marks[0] + data[:cuts[0]], marks[2] + data[cuts[0]:cuts[1]], marks[1] + data[cuts[1]:]
    first = dice[3] % 100 < settings.suffix_first
    output = suffix + prefix + middle if first else prefix + suffix + middle
    return "spm" if first else "psm", n, int(points[0]), int(points[1] - points[0]), output


def fill_in_middle(docs: DataFrame, *, id: str = "doc_id", text: str = "text",
                   settings: MiddleSettings = MiddleSettings()) -> DataFrame:
    """``docs`` with a column ``middle``: the rearranged text and how it was cut.

    Its fields: ``form`` (``plain``, ``psm``: prefix, suffix, middle, or ``spm``: suffix,
    prefix, middle), ``n`` (units of the text), ``prefix_chars`` and ``middle_chars`` (code
    points, null if plain) and ``output``. Each mark stands before its part. Texts
    that hold a mark, and null or empty ones (``output`` is then empty), stay plain.

    The cuts depend on the seed and the id only, so reruns and repeated rows agree;
    null ids share one draw. An existing column ``middle`` stays: the new one gets an
    underscore. Rows neither meet nor move; memory is that of one Arrow batch.
    """

    @F.pandas_udf(CUT_TYPE)
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in CUT_TYPE.split(", ")]
        for texts, digests in batches:
            rows = [rearrange(data or b"", tuple(int(digest[i:i + 8], 16) for i in range(0, 32, 8)), settings)
                    for data, digest in zip(texts, digests)]
            found = pd.DataFrame(rows, columns=columns)
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col(f"`{id}`").cast("string"), F.lit("")))
    name = free_name(docs, "middle")
    made = docs.withColumn(name, cut(F.col(f"`{text}`").cast("binary"), F.sha2(key.cast("binary"), 256)))
    return made.withColumn(name, F.col(name).withField("output", F.col(f"{name}.output").cast("string")))


def restore(output: Column, form: Column, settings: MiddleSettings = MiddleSettings()) -> Column:
    """The text from which ``fill_in_middle`` made ``output``; null if either is null."""
    prefix, suffix, middle = settings.marks

    def parts(first: str, second: str) -> Column:
        return F.split(output, rf"\Q{second}\E|\Q{middle}\E", 3)

    psm, spm = parts(prefix, suffix), parts(suffix, prefix)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(F.substr(psm[0], F.lit(len(prefix) + 1)), psm[2], psm[1]))
            .when(form == "spm", F.concat(spm[1], spm[2], F.substr(spm[0], F.lit(len(suffix) + 1)))))
