"""Word-level statistics of whole texts, computed inside Spark tasks on Arrow batches.

Words are maximal runs of characters other than the ASCII white space
U+0009..U+000D and U+0020, which is exactly what ``bytes.split()`` cuts at.
"""

from __future__ import annotations

import numpy as np

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words inside a window of ``size`` words that occurs at least twice in the list.

    Windows are numbered exactly (no hashing): word numbers are paired with the
    next word's number one position at a time, renumbering after each step.
    """
    n = len(words) - size + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    base = len(numbers)
    if len(numbers) == len(words):
        return 0
    key, highest = ids[:n], base
    for step in range(1, size):
        if highest * base >= 2**62:
            key = np.unique(key, return_inverse=True)[1]
            highest = len(words)
        key = key * base + ids[step:step + n]
        highest *= base
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    repeated = np.zeros(len(words), bool)
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    for step in range(size):
        repeated[step:step + n] |= again
    return int(np.count_nonzero(repeated))


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of STATISTICS for one whole text; all zero for null.

    Duplicate lines are lines (split at line feeds) that hold a word and equal
    an earlier line of the same text.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)] if "\n" in text else []
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )
