"""Numerical core of the context-mixing language model: bits, contexts, mixer.

A text is coded as its lower-cased words, each followed by a space, and a line feed. A
byte is a path of yes/no decisions in a fixed prefix code that gives frequent letters
short paths. For every decision, each context (the last one to five bytes of the word, the
whole word so far) looks up how often that decision was yes after the same context in the
training words. The tables of the last bytes are hashed and of fixed size; what is known of
the whole word so far is exact and comes with each word, as its path. The answers are weighted in the
logistic domain by one of 16 sets of weights: the gate is how much evidence two of the
contexts have. While a text is read, a correction of the weights follows the gradient of
its own coding cost, and a last table maps the mixed answer to what such answers turned
out to be.

Contexts begin with the word, so tables, weights and last table can all be learned from
counts of words, and a word that a batch holds many times is looked up once.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from itertools import chain

import numpy as np

ORDERS = (1, 2, 3, 5)
CONTEXTS = len(ORDERS) + 1  # and the word so far
#: Size of the table of each of the ORDERS as a power of two, and where it begins among all slots.
TABLE_BITS = np.array((14, 17, 19, 21))
TABLES = np.concatenate(([0], np.cumsum(1 << TABLE_BITS)))
SLOTS = int(TABLES[-1])
AT_ONCE = 1_000  # words looked up together: their arrays stay in the processor's cache
STEP = 32  # words of a text between corrections of the weights
RATE = 0.001
GATES = 16
FIRST_WEIGHT = 0.3
SCALE = 500  # stored stretch values are in units of 1/SCALE
BUCKETS = 49  # of the last table, over mixed answers from -12 to 12
#: Bytes from frequent to rare in Latin-script text; all others follow in byte order.
FREQUENT = b" etaoinsrhldcumfpgwybv,.k\nxjqz-'0123456789|"
ODD = np.uint64(0x9E3779B97F4A7C15)
END = b"\n"


def _prefix_code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length, decisions (numbered) and answers of every byte in a Huffman code for FREQUENT."""
    order = list(FREQUENT) + [b for b in range(256) if b not in FREQUENT]
    heap = [(1 / (3 + rank) ** 1.5, byte, (byte,)) for rank, byte in enumerate(order)]
    heapq.heapify(heap)
    paths: dict[int, list[tuple[int, int]]] = {b: [] for b in range(256)}
    for number in range(255):
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        for side, members in enumerate((left, right)):
            for byte in members:
                paths[byte].append((number, side))
        heapq.heappush(heap, (a + b, 256 + number, left + right))
    lengths = np.array([len(paths[b]) for b in range(256)])
    nodes, answers = np.zeros((2, 256, lengths.max()), np.uint64)
    for byte, path in paths.items():
        nodes[byte, :len(path)], answers[byte, :len(path)] = zip(*path[::-1])
    return lengths, nodes, answers.astype(bool)


LENGTHS, NODES, ANSWERS = _prefix_code()
#: How many decisions two bytes have in common, the one that parts them included.
SHARED = np.argmin(ANSWERS[:, None] == ANSWERS[None], axis=2) + 1
np.fill_diagonal(SHARED, LENGTHS)


def coded_words(text: str | None) -> list[bytes]:
    """The words of a text as they are coded, and the end."""
    return [*(text.encode().lower().split() if text else ()), END]


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the words as coded, the size of each word, and for every byte where its word starts."""
    data = np.frombuffer(b" ".join([*words, b""]).replace(b"\n ", b"\n"), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    sizes[[i for i, word in enumerate(words) if word == END]] = 1
    return data, sizes, np.repeat(np.cumsum(sizes) - sizes, sizes)


def steps(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte of the words: a 64-bit hash of the word before it, and the byte; the size of each word."""
    data, sizes, starts = _joined(words)
    # A difference of running sums, taken back to the word's start.
    powers = np.multiply.accumulate(np.full(len(data), ODD))
    undo = np.multiply.accumulate(np.full(len(data), np.uint64(pow(int(ODD), -1, 1 << 64))))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers, dtype=np.uint64)))
    return ((sums[:-1] - sums[starts]) * undo[starts]).view(np.int64), data, sizes


def branch_states(sizes: np.ndarray, byte: np.ndarray, n: np.ndarray) -> np.ndarray:
    """States of the decisions of every ``byte`` that can follow a word so far, in a row.

    The bytes after one word so far stand together, ``sizes`` of them; ``n`` counts how
    often each followed in training.
    """
    others = np.repeat(sizes, sizes)
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = np.cumsum(others)
    own = np.repeat(np.arange(len(byte)), others)
    other = np.arange(len(own)) - np.repeat(ends - others - first, others)
    shared = SHARED[byte[own], byte[other]]
    step = np.arange(shared.sum()) - np.repeat(np.cumsum(shared) - shared, shared)
    stops = np.cumsum(LENGTHS[byte])
    at = np.repeat((stops - LENGTHS[byte])[own], shared) + step
    side = ANSWERS[np.repeat(byte[other], shared), step]
    counts = np.bincount(2 * at + side, np.repeat(n[other], shared), 2 * int(LENGTHS[byte].sum()))
    return slot_states(counts.reshape(-1, 2))


def paths(words: list[bytes], times: np.ndarray, known: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[bytes]:
    """For each word, the states of its decisions after the whole word so far.

    They come from how many ``times`` the words occur. For words so far that other words
    begin with, too, ``known`` has the counts of all: hash, next byte, times.
    """
    before, byte, sizes = steps(words)
    n = np.where(np.isin(before, known[0]), 0, np.repeat(times, sizes))
    _, context = np.unique(np.concatenate((before, known[0])), return_inverse=True)
    branches, own = np.unique(context * 256 + np.concatenate((byte, known[1])), return_inverse=True)
    total = np.bincount(own, np.concatenate((n, known[2])))
    next_byte = branches % 256
    states = branch_states(np.unique(branches // 256, return_counts=True)[1], next_byte, total)
    starts = np.cumsum(LENGTHS[next_byte]) - LENGTHS[next_byte]
    lengths = LENGTHS[byte]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1]) + np.repeat(starts[own[:len(byte)]] - ends + lengths, lengths)
    stops = (2 * ends[np.cumsum(sizes) - 1]).tolist()
    found = states[at].tobytes()
    return [found[i:j] for i, j in zip([0, *stops], stops)]


def decisions(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots (a column for each of the ORDERS) and answers of all decisions, and how many each word takes."""
    data, sizes, starts = _joined(words)
    place = np.arange(len(data)) - starts
    contexts = np.zeros((len(ORDERS), len(data)), np.uint64)
    value = np.zeros(len(data), np.uint64)
    for back in range(1, max(ORDERS) + 1):
        earlier = np.zeros(len(data), np.uint64)
        earlier[back:] = data[:-back]
        earlier[place < back] = 0
        value = value * np.uint64(257) + earlier + np.uint64(1)
        if back in ORDERS:
            contexts[ORDERS.index(back)] = value
    lengths = LENGTHS[data]
    ends = np.cumsum(lengths)
    step = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
    byte = np.repeat(data, lengths)
    nodes = NODES[byte, step] * np.uint64(0xD6E8FEB86659FD93)
    slots = np.empty((len(nodes), len(ORDERS)), np.int32)
    for k, bits in enumerate(TABLE_BITS):
        mixed = (np.repeat(contexts[k] * ODD, lengths) ^ nodes) * ODD
        slots[:, k] = (mixed ^ mixed >> np.uint64(32)) * ODD >> np.uint64(64 - bits)
        slots[:, k] += TABLES[k]
    taken = np.add.reduceat(lengths, np.cumsum(sizes) - sizes) if len(words) else np.zeros(0, np.int64)
    return slots, ANSWERS[byte, step], taken


def slot_states(counts: np.ndarray) -> np.ndarray:
    """Counts of no and yes (last axis) as one 16-bit number: stretched share of yes, and a level 0-3 of evidence."""
    no, yes = counts[..., 0].astype(np.float64), counts[..., 1].astype(np.float64)
    stretch = np.clip(np.log((yes + 0.2) / (no + 0.2)), -8, 8)
    return (np.round(stretch * SCALE) * 4 + np.digitize(no + yes, (1, 8, 256))).astype(np.int16)


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Mixer:
    """Mixes the states of all slots and of the words' paths by ``weights`` (gate, context) and the ``last`` table (gate, bucket)."""

    def __init__(self, states: np.ndarray, weights: np.ndarray | None = None, last: np.ndarray | None = None):
        self.states = states
        self.weights = np.full((GATES, CONTEXTS), FIRST_WEIGHT, np.float32) if weights is None else weights.astype(np.float32)
        self.last = np.full((GATES, BUCKETS), np.nan) if last is None else last
        self.last = self.last.astype(np.float32).ravel()

    def look_up(self, words: list[bytes], paths: list[bytes]) -> tuple[np.ndarray, ...]:
        """Inputs (decision, context), gate, mixed answer, answer of each decision; decisions of each word."""
        parts = [self._look_up(words[i:i + AT_ONCE], paths[i:i + AT_ONCE]) for i in range(0, max(1, len(words)), AT_ONCE)]
        return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts, strict=True)))

    def _look_up(self, words: list[bytes], paths: list[bytes]) -> tuple[np.ndarray, ...]:
        slots, answers, taken = decisions(words)
        found = np.column_stack((self.states[slots], np.frombuffer(b"".join(paths), np.int16)))
        gates = ((found[:, -1] & 3) * 4 + (found[:, 2] & 3)).astype(np.int32)
        inputs = (found >> 2).astype(np.float32) / SCALE
        return inputs, gates, np.einsum("nk,nk->n", inputs, self.weights[gates]), answers, taken

    def newton_sums(self, words: list[bytes], paths: list[bytes], times: np.ndarray) -> np.ndarray:
        """Per gate: gradient and curvature of the coding cost of words that occur ``times`` times."""
        inputs, gates, mixed, answers, taken = self.look_up(words, paths)
        weight = np.repeat(times, taken).astype(np.float64)
        chance = squash(np.clip(mixed, -12, 12).astype(np.float64))
        terms = [(answers - chance) * weight * inputs[:, k] for k in range(CONTEXTS)]
        curve = chance * (1 - chance) * weight
        terms += [curve * inputs[:, i] * inputs[:, j] for i in range(CONTEXTS) for j in range(CONTEXTS)]
        return np.stack([np.bincount(gates, term, minlength=GATES) for term in terms], axis=1)

    def bucket(self, mixed: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return gates * BUCKETS + np.round((np.clip(mixed, -12, 12) + 12) * 2).astype(np.int32)

    def static_bits(self, words: list[bytes], paths: list[bytes]) -> np.ndarray:
        """Coding cost of each word by itself, before any correction."""
        _, _, mixed, answers, taken = self.look_up(words, paths)
        chance = squash(np.clip(mixed, -12, 12))
        return -np.add.reduceat(np.log2(np.where(answers, chance, 1 - chance)), np.cumsum(taken) - taken)

    def answers_met(self, words: list[bytes], paths: list[bytes], times: np.ndarray) -> np.ndarray:
        """Per gate and bucket of the mixed answer: how often the decision was no, and yes."""
        _, gates, mixed, answers, taken = self.look_up(words, paths)
        bucket, weight = self.bucket(mixed, gates), np.repeat(times, taken)
        return np.stack([np.bincount(bucket[answers == side], weight[answers == side], GATES * BUCKETS)
                         for side in (False, True)], axis=1)

    def bits(self, texts: list[list[bytes]], path_of: Callable[[bytes], bytes]) -> np.ndarray:
        """Coding cost of every word of the texts (each given as its coded words), in text order."""
        words = list(set(chain.from_iterable(texts)))
        number = dict(zip(words, range(len(words)), strict=True))
        inputs, gates, mixed, answers, taken = self.look_up(words, list(map(path_of, words)))
        starts = np.cumsum(taken) - taken
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        firsts = np.cumsum(sizes) - sizes
        order = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
        correction = np.zeros((len(texts), CONTEXTS), np.float32)
        total = np.zeros(len(order))
        for done in range(0, int(sizes.max(initial=0)), STEP):
            active = np.flatnonzero(sizes > done)
            count = np.minimum(sizes[active] - done, STEP)
            ends = np.cumsum(count)
            places = np.arange(ends[-1]) + np.repeat(firsts[active] + done - ends + count, count)
            own = order[places]
            length = taken[own]
            stops = np.cumsum(length)
            at = np.arange(stops[-1]) + np.repeat(starts[own] - stops + length, length)
            text_stops = stops[ends - 1]
            text_starts = np.concatenate(([0], text_stops[:-1]))
            x, yes = inputs[at], answers[at]
            z = mixed[at] + np.einsum("nk,nk->n", x, np.repeat(correction[active], text_stops - text_starts, axis=0))
            np.clip(z, -12, 12, out=z)
            chance = squash(z)
            met = self.last[self.bucket(z, gates[at])]
            coded = np.where(np.isnan(met), chance, (chance + met) / 2)
            coded = np.where(yes, coded, 1 - coded)
            total[places] = -np.add.reduceat(np.log2(coded), stops - length, dtype=np.float64)
            x *= (yes - chance)[:, None]
            correction[active] += RATE * np.add.reduceat(x, text_starts, axis=0)
        return total
