"""64-bit SimHash fingerprints of whole texts."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

HASH_SEED = 42
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of one text, as an unsigned 64-bit number.

    Words (ASCII letters lower-cased) are cut at ASCII white space; every run of
    ``shingle`` words, repeats included, is hashed with XXH64. A text with fewer
    words is one shingle, a text without words has fingerprint zero. A bit is set
    if more than half the hashes set it.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    cuts = map(slice, starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(HASH_SEED)), "<u8")
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[first:first + BLOCK].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])
