"""Euclidean k-means with many starts, exact silhouette, cluster summaries.

Vectors arrive in compact form (``num``: scaled numeric block, ``codes``: level
index per categorical column, -1 when unseen) and are expanded to dense
vectors batch by batch inside the kernels.

The random starts of k-means race on a bounded sample, each in a task of its own. The best of
every k go on over larger and larger samples, and the one with the least inertia over all records
descends over all of them. The runs of all k do so *together*: one Spark
job per Lloyd iteration evaluates all active runs on each batch
with one matrix product, and emits per-centre partial sums that are added in a tree. Only centres
travel through the driver, a number of them that doesn't depend on the
data. The random numbers are a hash of
``record_id``, so results do not depend on partitioning and retried tasks
reproduce them.

The exact silhouette is quadratic by definition. Records are packed into blocks of bounded
size, and every block meets every other in a cross join, so that no copies of records are
shuffled. The sums of distances to every cluster of every labelling are added up while the
blocks stream past. ``estimate_silhouette`` scores a hash sample of
records against an independent hash sample, so its cost stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.operators.block_clustering import _next_centres, _sqdist, cluster_block, distance_sums, silhouettes
from cohortwise.session import stable

# K-means iterations leave out the records that stay in their cluster while no centre moves farther than
# so many times its last step; they do so once those are all but this share of the records read so far.
REACHES = (16, 4)
NEAR_SHARE = 0.25
# Each sample that k-means descends over before it reads all records is so many times as large as the one before.
GROWTH = 8


@dataclass(frozen=True)
class VectorSpec:
    """How a compact (num, codes) row expands into a dense vector."""

    n_numeric: int
    offsets: tuple
    width: int

    @staticmethod
    def numeric_only(dim: int) -> "VectorSpec":
        return VectorSpec(dim, (), dim)


def expand(num: np.ndarray, codes: np.ndarray, spec: VectorSpec) -> np.ndarray:
    n = num.shape[0]
    x = np.zeros((n, spec.width), dtype=np.float64)
    if spec.n_numeric:
        x[:, :spec.n_numeric] = num
    if spec.offsets:
        known = codes >= 0
        x[np.nonzero(known)[0], (codes + np.array(spec.offsets))[known]] = 1.0
    return x


def _list_matrix(arr, width: int, dtype) -> np.ndarray:
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if width == 0:
        return np.zeros((n, 0), dtype=dtype)
    return np.asarray(arr.flatten().to_numpy(zero_copy_only=False), dtype=dtype).reshape(n, width)


def batch_vectors(batch: pa.RecordBatch, spec: VectorSpec):
    num = _list_matrix(batch.column("num"), spec.n_numeric, np.float64)
    codes = _list_matrix(batch.column("codes"), len(spec.offsets), np.int64)
    return expand(num, codes, spec)


def _as_bytes(data: DataFrame, spec: VectorSpec) -> DataFrame:
    """The vector of every record as one binary value, ``vector``, which tasks take over without a look at its single numbers."""

    def pack(batches):
        for b in batches:
            num = _list_matrix(b.column("num"), spec.n_numeric, np.float64)
            codes = _list_matrix(b.column("codes"), len(spec.offsets), np.int32)
            packed = np.hstack([np.ascontiguousarray(part).view(np.uint8).reshape(len(part), part.shape[1] * part.itemsize) for part in (num, codes)])
            ends = np.arange(len(packed) + 1, dtype=np.int32) * packed.shape[1]
            values = pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(ends), pa.py_buffer(packed.tobytes())])
            yield pa.RecordBatch.from_arrays([values], names=["vector"])

    return data.select("num", "codes").mapInArrow(pack, "vector binary")


def _byte_vectors(batch: pa.RecordBatch, spec: VectorSpec, part_rows: int = 500) -> Iterator[np.ndarray]:
    """The dense vectors of a batch of ``_as_bytes``, in parts that stay in the processor's cache."""
    width = 8 * spec.n_numeric + 4 * len(spec.offsets)
    for start in range(0, len(batch), part_rows):
        part = batch.column("vector")[start:start + part_rows]
        first = np.frombuffer(part.buffers()[1], np.int32, 1, 4 * part.offset)[0]
        rows = np.frombuffer(part.buffers()[2] or b"", np.uint8, len(part) * width, first).reshape(len(part), width)
        num, codes = rows[:, :8 * spec.n_numeric], rows[:, 8 * spec.n_numeric:]
        yield expand(np.ascontiguousarray(num).view(np.float64), np.ascontiguousarray(codes).view(np.int32), spec)


@dataclass
class Run:
    k: int
    start: int
    centers: np.ndarray | None = None
    inertia: float = math.inf
    sizes: np.ndarray | None = None
    iterations: int = 0
    converged: bool = False
    # Records given to clusters that no record is nearest to, because fewer
    # different vectors exist than clusters: record_id -> cluster.
    moved: dict[int, int] = field(default_factory=dict)


def _tree_sum(data: DataFrame, kernel, size: int) -> np.ndarray:
    """Run ``kernel`` per partition (one packed float64 vector each) and add them up.

    The partials are combined in a tree, so the driver receives only a few
    vectors however many partitions there are.
    """
    packed = data.mapInArrow(kernel, "blob binary").rdd
    return packed.map(lambda r: np.frombuffer(r[0], dtype=np.float64)).treeAggregate(
        np.zeros(size), np.add, np.add, depth=2)


class _Nearest:
    """Adds up records per nearest centre, for several runs at once.

    Distances to all centres of all runs are one matrix product, and per-centre
    sums another (with the 0/1 assignment matrix). Records come in parts that stay in the
    processor's cache and need only the columns they use.
    """

    def __init__(self, centres: list[np.ndarray], reach: list[float] | None = None):
        self.stacked, self.reach = np.vstack(centres), reach
        self.squares = (self.stacked ** 2).sum(1)[:, None]
        ends = np.cumsum([0] + [len(c) for c in centres])
        self.slots = list(zip(ends[:-1], ends[1:]))
        self.totals = np.zeros((len(self.stacked), self.stacked.shape[1] + 2))

    def add(self, x: np.ndarray, part_rows: int = 500) -> np.ndarray:
        """Add ``x`` to the sums, without those records that may change cluster within ``reach``; returns which these are."""
        return np.concatenate([np.zeros(0, bool)] + [self._add(x[s:s + part_rows]) for s in range(0, len(x), part_rows)])

    def _add(self, x: np.ndarray) -> np.ndarray:
        used = np.flatnonzero(x.any(0))
        x, rows = np.ascontiguousarray(x[:, used]), np.arange(len(x))
        norms, near = (x * x).sum(1), np.zeros(len(x), bool)
        d = (-2.0 * self.stacked[:, used]) @ x.T
        d += self.squares
        labels, own = np.empty((len(self.slots), len(x)), np.int64), np.empty((len(self.slots), len(x)))
        for t, (start, end) in enumerate(self.slots):
            least, label = d[start].copy(), np.full(len(x), start)
            for slot in range(start + 1, end):
                label[d[slot] < least] = slot
                np.minimum(least, d[slot], out=least)
            labels[t], own[t] = label, np.maximum(least + norms, 0.0)
            if self.reach is not None:
                d[label, rows] = np.inf
                lead = np.sqrt(np.maximum(d[start:end].min(0) + norms, 0.0)) - np.sqrt(own[t])
                near |= lead <= 2.0 * self.reach[t] + 1e-6 * (1.0 + np.sqrt(norms))
        assign = np.zeros(d.shape)
        assign[labels, rows] = ~near
        self.totals[:, 0] += assign.sum(1)
        self.totals[:, 1] += np.bincount(labels.ravel(), (own * ~near).ravel(), len(self.stacked))
        self.totals[:, 2 + used] += assign @ x
        return near


def _lloyd_step(data: DataFrame, centres: list[np.ndarray], spec: VectorSpec) -> np.ndarray:
    """Number, squared distances and sum of the records (``vector``) nearest to each centre of each run."""

    def kernel(batches):
        nearest = _Nearest(centres)
        for b in batches:
            for x in _byte_vectors(b, spec):
                nearest.add(x)
        yield pa.RecordBatch.from_pydict({"blob": [nearest.totals.tobytes()]}, schema=pa.schema([("blob", pa.binary())]))

    slots = sum(map(len, centres))
    return _tree_sum(data, kernel, slots * (spec.width + 2)).reshape(slots, -1)


@dataclass
class _Near:
    """The ``rows`` that may change cluster while no centre moves farther than ``reach`` from ``anchors``, about a ``share`` of all records.

    ``rest`` are the sums of the others. All but ``rows`` and ``share`` are lists with an entry for each run.
    """

    rows: DataFrame
    share: float
    anchors: list[np.ndarray]
    reach: list[float]
    rest: list[np.ndarray]

    def holds(self, centres: list[np.ndarray]) -> bool:
        return all(_longest_step(a, c) <= far for a, c, far in zip(self.anchors, centres, self.reach))

    def keep(self, active: list[bool]) -> None:
        self.anchors, self.reach, self.rest = (
            [v for v, on in zip(values, active) if on] for values in (self.anchors, self.reach, self.rest))


def _settled(data: DataFrame, centres: list[np.ndarray], reach: list[float], spec: VectorSpec) -> tuple[DataFrame, np.ndarray]:
    """The records that may change cluster while no centre moves farther than ``reach``, and the sums of all others."""
    schema = pa.schema([("vector", pa.binary()), ("blob", pa.binary())])

    def split(batches):
        nearest = _Nearest(centres, reach)
        for b in batches:
            near = [nearest.add(x) for x in _byte_vectors(b, spec)]
            kept = b.column("vector").filter(pa.array(np.concatenate([np.zeros(0, bool), *near])))
            yield pa.RecordBatch.from_arrays([kept, pa.nulls(len(kept), pa.binary())], schema=schema)
        yield pa.RecordBatch.from_pylist([{"blob": nearest.totals.tobytes()}], schema=schema)

    parts = data.mapInArrow(split, "vector binary, blob binary").persist()
    slots = sum(map(len, centres))
    sums = parts.where("blob is not null").select("blob").rdd.map(lambda r: np.frombuffer(r[0])).treeAggregate(
        np.zeros(slots * (spec.width + 2)), np.add, np.add, depth=2)
    return parts, sums.reshape(slots, -1)


def _moved_sums(sums: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """``sums`` of the same records, with squared distances from the centres ``after`` instead of ``before``."""
    step, sizes = before - after, sums[:, 0]
    sums = sums.copy()
    sums[:, 1] += 2.0 * (step * (sums[:, 2:] - sizes[:, None] * before)).sum(1) + sizes * (step * step).sum(1)
    return sums


def _race(data: DataFrame, n: int, spec: VectorSpec, ks, n_init: int, seed: int, rows: int, finalists: int) -> tuple[list[Run], np.ndarray]:
    """The most promising starts of every k, from a race of all starts on about ``rows`` random records, and these.

    Each start is seeded and descends inside one task; a table of up to ``rows`` records is used whole.
    Of starts that came to rest at the same inertia only the first goes on.
    """
    spark = data.sparkSession
    drawn = (data if n <= rows else data.where(_hash_uniform(seed + 2) < rows / n)).select(
        "record_id", "num", "codes").orderBy("record_id").collect()
    ids = np.array([r["record_id"] for r in drawn], dtype=np.int64)
    num = np.array([r["num"] for r in drawn], dtype=np.float64).reshape(len(drawn), spec.n_numeric)
    codes = np.array([r["codes"] for r in drawn], dtype=np.int64).reshape(len(drawn), len(spec.offsets))

    def run(batches):
        x = expand(num, codes, spec)
        for batch in batches:
            found = [cluster_block(x, ids, k, [start], seed) for k, start in zip(batch["k"], batch["start"])]
            yield pd.DataFrame({"k": batch["k"], "start": batch["start"], "missing": [int(f[1]) for f in found],
                                "inertia": [float(f[2]) for f in found], "centres": [f[0].tobytes() for f in found]})

    # Large k take longest, so they begin first, each in a task of its own.
    entries = [(int(k), start) for k in sorted(ks, reverse=True) for start in range(n_init)]
    starts = spark.createDataFrame(spark.sparkContext.parallelize(entries, len(entries)), "k int, start int")
    results = starts.mapInPandas(run, "k int, start int, missing int, inertia double, centres binary").collect()
    results.sort(key=lambda r: (r["missing"], r["inertia"], r["start"]))
    runs = []
    for k in ks:
        chosen = []
        for r in results:
            if r["k"] == k and not any(math.isclose(r["inertia"], c["inertia"], rel_tol=1e-9) for c in chosen):
                chosen.append(r)
        runs += [Run(k, r["start"], np.frombuffer(r["centres"]).reshape(k, -1).copy()) for r in chosen[:finalists]]
    return runs, expand(num, codes, spec)


def kmeans_many(data: DataFrame, spec: VectorSpec, ks, n_init: int = 20, seed: int = 42,
                max_iter: int = 300, race_rows: int = 8_000, finalists: int = 3) -> dict[int, Run]:
    """Fit k-means for every k in ``ks`` with ``n_init`` k-means++ starts each.

    ``data`` holds ``record_id``, ``num`` and ``codes`` and should be
    materialised. All starts race on about ``race_rows`` random records; the ``finalists`` with the
    least inertia there go on over larger samples, and of these the one with the least inertia over
    all records descends over all. A run stops when no centre moves
    (but for rounding errors), i.e. when assignments are a fixed point; it
    then reports the SSE of that assignment. Per k the start with the least
    inertia among those with no empty cluster wins.
    """
    n, rows = data.count(), race_rows
    runs, sample = _race(data, n, spec, ks, n_init, seed, race_rows, finalists)
    while 2 * GROWTH * rows <= n:
        rows *= GROWTH
        part = _as_bytes(data.where(_hash_uniform(seed + 2) < rows / n), spec).persist()
        _descend(part, runs, spec, max_iter, sample, least_gain=1 / rows)
        part.unpersist()
    vectors = _as_bytes(data, spec).persist()
    if n > race_rows:
        runs = _leaders(vectors, runs, spec)
    _descend(vectors, runs, spec, max_iter, sample)
    best: dict[int, Run] = {}
    for r in runs:
        if r.sizes is None or np.any(r.sizes == 0):
            continue
        if r.k not in best or r.inertia < best[r.k].inertia:
            best[r.k] = r
    for k in ks:
        if k not in best:
            best[k] = min((r for r in runs if r.k == k), key=lambda r: r.inertia)
            _fill_empty(data, vectors, best[k], spec, max_iter, sample)
    vectors.unpersist()
    return best


def _leaders(data: DataFrame, runs: list[Run], spec: VectorSpec) -> list[Run]:
    """The run of every k with the least inertia over all records, those without empty clusters first."""
    centres = [r.centers for r in runs]
    found = np.split(_lloyd_step(data, centres, spec), np.cumsum([len(c) for c in centres])[:-1])
    best: dict[int, tuple] = {}
    for run, sums in zip(runs, found):
        score = (int((sums[:, 0] == 0).sum()), float(sums[:, 1].sum()))
        if run.k not in best or score < best[run.k][0]:
            best[run.k] = score, run
    return [run for _, run in best.values()]


def _descend(data: DataFrame, runs: list[Run], spec: VectorSpec, max_iter: int, sample: np.ndarray,
             least_gain: float = 0.0) -> None:
    """Lloyd iterations of the runs until each is at a fixed point, or lowers its inertia by less than the share ``least_gain``.

    Once centres move little, most records can't change cluster any more, by the triangle
    inequality. Their sums are then kept, and iterations read only the others, until some centre has
    moved too far. As the steps get smaller, the same is done again among those others. A random
    ``sample`` of the records tells when that pays.
    """
    active, steps, levels = runs, None, []
    for it in range(max_iter):
        if not active:
            break
        centres = [r.centers for r in active]
        _drop(levels, next((i for i, level in enumerate(levels) if not level.holds(centres)), len(levels)))
        share = levels[-1].share if levels else 1.0
        for times in REACHES if steps is not None else ():
            reach = [times * step for step in steps]
            left = float(_Nearest(centres, reach).add(sample).mean())
            if left < NEAR_SHARE * share:
                rows, rest = _settled(_unsettled(data, levels), centres, reach, spec)
                levels.append(_Near(rows, left, centres, reach, np.split(rest, np.cumsum([len(c) for c in centres])[:-1])))
                break
        totals = _lloyd_step(_unsettled(data, levels), centres, spec)
        for level in levels:
            totals += _moved_sums(np.vstack(level.rest), np.vstack(level.anchors), np.vstack(centres))
        still, steps = [], []
        for run, sums in zip(active, np.split(totals, np.cumsum([len(c) for c in centres])[:-1])):
            moved_to, moved = _next_centres(run.centers, sums)
            if it and least_gain:
                moved = moved and run.inertia - sums[:, 1].sum() > least_gain * run.inertia
            run.inertia, run.sizes, run.iterations, run.converged = float(sums[:, 1].sum()), sums[:, 0], it + 1, not moved
            still.append(moved)
            steps.append(_longest_step(run.centers, moved_to))
            if moved:
                run.centers = moved_to
        for level in levels:
            level.keep(still)
        active, steps = ([v for v, on in zip(values, still) if on] for values in (active, steps))
    _drop(levels, 0)


def _unsettled(data: DataFrame, levels: list[_Near]) -> DataFrame:
    return levels[-1].rows.where("blob is null").select("vector") if levels else data


def _drop(levels: list[_Near], first: int) -> None:
    for level in levels[first:]:
        level.rows.unpersist()
    del levels[first:]


def _longest_step(before: np.ndarray, after: np.ndarray) -> float:
    return float(np.sqrt(((after - before) ** 2).sum(1).max()))


def _fill_empty(data: DataFrame, vectors: DataFrame, run: Run, spec: VectorSpec, max_iter: int, sample: np.ndarray) -> None:
    """Leave no cluster of ``run`` empty; ``vectors`` are those of ``data`` as ``_as_bytes`` gives them.

    An empty cluster restarts at the record farthest from its centre (ties to the
    smallest ``record_id``), which lowers the inertia. Once every record lies on a
    centre there are fewer different vectors than clusters; then copies move, each
    the smallest ``record_id`` that is not the first of its cluster.
    """
    while True:
        placed = assign_nearest(data, spec, {run.k: run.centers}, ["record_id", "num", "codes"],
                                with_distance=True, exact=True).select(
            "record_id", "num", "codes", F.col("labels")[0].alias("c"), F.col("distances")[0].alias("d"))
        first = {r["c"]: r["id"] for r in placed.groupBy("c").agg(F.min("record_id").alias("id")).collect()}
        empty = [c for c in range(run.k) if c not in first]
        if not empty:
            return
        far = placed.orderBy(F.desc("d"), "record_id").first()
        if far["d"] <= 1e-9 * (1.0 + float(np.abs(run.centers).max(initial=0.0))):
            spare = (placed.where(~F.col("record_id").isin(list(first.values())))
                     .orderBy("record_id").limit(len(empty)).collect())
            run.moved = {r["record_id"]: c for r, c in zip(spare, empty)}
            return
        codes = np.array([far["codes"]], dtype=np.int64).reshape(1, len(spec.offsets))
        run.centers[empty[0]] = expand(np.array([far["num"]]).reshape(1, spec.n_numeric), codes, spec)[0]
        _descend(vectors, [run], spec, max_iter, sample)


def assign_runs(data: DataFrame, spec: VectorSpec, best: dict[int, Run]) -> DataFrame:
    """Records with ``labels`` (one per k in sorted order) by the fitted runs; no cluster is empty."""
    out = assign_nearest(data, spec, {k: r.centers for k, r in best.items()},
                         ["record_id", "num", "codes"], exact=any(r.moved for r in best.values()))
    if not any(r.moved for r in best.values()):
        return out
    labels = []
    for t, k in enumerate(sorted(best)):
        label = F.col("labels")[t]
        for record_id, cluster in best[k].moved.items():
            label = F.when(F.col("record_id") == record_id, F.lit(cluster)).otherwise(label)
        labels.append(label)
    return out.withColumn("labels", F.array(*labels))


def _exact_sqdist(x: np.ndarray, c: np.ndarray, chunk: int = 512) -> np.ndarray:
    """Sum of squared differences, computed directly (no cancellation)."""
    out = np.empty((x.shape[0], c.shape[0]))
    for s in range(0, x.shape[0], chunk):
        diff = x[s:s + chunk, None, :] - c[None, :, :]
        out[s:s + chunk] = np.einsum("ijk,ijk->ij", diff, diff)
    return out


def assign_nearest(data: DataFrame, spec: VectorSpec, centers: dict[int, np.ndarray],
                   keep: list[str], with_distance: bool = False, exact: bool = False
                   ) -> DataFrame:
    """Add ``labels`` (array<int>, one per k in sorted order) by least squared distance.

    Ties go to the lower centre number. With ``with_distance`` a ``distances``
    array (Euclidean distance to the chosen centre) is added too. ``exact``
    computes distances from differences rather than the expanded form, so
    records equal to a centre are at distance exactly 0.
    """
    ks = sorted(centers)
    stacked = np.vstack([centers[k] for k in ks])
    bounds = np.cumsum([0] + [centers[k].shape[0] for k in ks])
    in_schema = data.select(*keep).schema
    fields = list(in_schema.fields) + [T.StructField("labels", T.ArrayType(T.IntegerType()))]
    if with_distance:
        fields.append(T.StructField("distances", T.ArrayType(T.DoubleType())))
    out_schema = T.StructType(fields)

    def kernel(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            x = batch_vectors(b, spec)
            d = _exact_sqdist(x, stacked) if exact else _sqdist(x, stacked)
            labs = np.stack([d[:, bounds[t]:bounds[t + 1]].argmin(1) for t in range(len(ks))], 1)
            cols = {name: b.column(name) for name in keep}
            offsets = np.arange(0, b.num_rows * len(ks) + 1, len(ks), dtype=np.int32)
            cols["labels"] = pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(labs.astype(np.int32).ravel()))
            if with_distance:
                dist = np.sqrt(np.stack([d[np.arange(b.num_rows), bounds[t] + labs[:, t]]
                                         for t in range(len(ks))], 1))
                cols["distances"] = pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(dist.ravel()))
            yield pa.RecordBatch.from_pydict(cols)

    return data.mapInArrow(kernel, out_schema)


def labelled_inertia(data: DataFrame, spec: VectorSpec, ks: list[int]) -> dict[int, float]:
    """Within-cluster sum of squared distances to the cluster means, per labelling.

    ``data`` holds ``num``, ``codes`` and ``labels`` aligned with ``ks``. Two
    passes with tree-summed partials: cluster sums and counts, then squared
    distances to the resulting means.
    """
    offsets = np.cumsum([0] + list(ks))
    n_slots, width = int(offsets[-1]), spec.width

    def sums_kernel(batches):
        counts, sums = np.zeros(n_slots), np.zeros((n_slots, width))
        for b in batches:
            if b.num_rows == 0:
                continue
            x = batch_vectors(b, spec)
            labs = _list_matrix(b.column("labels"), len(ks), np.int64)
            for t in range(len(ks)):
                slot = labs[:, t] + offsets[t]
                counts += np.bincount(slot, minlength=n_slots)
                assign = np.zeros((len(x), ks[t]))
                assign[np.arange(len(x)), labs[:, t]] = 1.0
                sums[offsets[t]:offsets[t + 1]] += assign.T @ x
        yield pa.RecordBatch.from_pydict(
            {"blob": [np.concatenate([counts, sums.ravel()]).tobytes()]},
            schema=pa.schema([("blob", pa.binary())]))

    total = _tree_sum(data, sums_kernel, n_slots * (width + 1))
    counts = total[:n_slots]
    means = total[n_slots:].reshape(n_slots, width) / np.maximum(counts, 1.0)[:, None]

    def sse_kernel(batches):
        sse = np.zeros(n_slots)
        for b in batches:
            if b.num_rows == 0:
                continue
            x = batch_vectors(b, spec)
            labs = _list_matrix(b.column("labels"), len(ks), np.int64)
            for t in range(len(ks)):
                slot = labs[:, t] + offsets[t]
                diff = x - means[slot]
                sse += np.bincount(slot, np.einsum("ij,ij->i", diff, diff), n_slots)
        yield pa.RecordBatch.from_pydict({"blob": [sse.tobytes()]},
                                         schema=pa.schema([("blob", pa.binary())]))

    sse = _tree_sum(data, sse_kernel, n_slots)
    return {k: float(sse[offsets[t]:offsets[t + 1]].sum()) for t, k in enumerate(ks)}


def _pair_blocks(df: DataFrame, blocks: int, left_mask, right_mask) -> DataFrame:
    """Replicate records to (left block, right block) pair groups."""
    blk = F.pmod(F.xxhash64("record_id", F.lit(7)), F.lit(blocks)).cast("int")
    seq = F.sequence(F.lit(0), F.lit(blocks - 1))
    right = df.where(right_mask).select("*", F.explode(seq).alias("other"), blk.alias("blk")).select(
        "*", (F.col("other") * blocks + F.col("blk")).alias("pair"), F.lit(False).alias("left"))
    left = df.where(left_mask).select("*", F.explode(seq).alias("other"), blk.alias("blk")).select(
        "*", (F.col("blk") * blocks + F.col("other")).alias("pair"), F.lit(True).alias("left"))
    return left.unionByName(right).drop("other", "blk")


def _dense_part(part, spec: VectorSpec) -> np.ndarray:
    n = len(part)
    num = (np.stack(part["num"].to_numpy()) if spec.n_numeric else np.zeros((n, 0)))
    codes = (np.stack(part["codes"].to_numpy()) if spec.offsets else np.zeros((n, 0)))
    return expand(num.reshape(n, spec.n_numeric), codes.astype(np.int64), spec)


def _slot_onehot(part, n_slots: int) -> np.ndarray:
    sl = np.stack(part["slots"].to_numpy()).astype(np.int64)
    onehot = np.zeros((len(part), n_slots))
    for t in range(sl.shape[1]):
        onehot[np.arange(len(part)), sl[:, t]] = 1.0
    return onehot


def silhouette_sums(data: DataFrame, spec: VectorSpec, n_slots: int, left_mask, right_mask, n_rows: int,
                    block_rows: int = 3000) -> DataFrame:
    """Per record of ``left_mask``: sum of Euclidean distances to each (labelling, cluster) slot of the records of ``right_mask``.

    ``data`` holds ``record_id``, ``num``, ``codes`` and ``slots`` (array<int>,
    the global slot of the record's cluster in every labelling). Both sides are samples of up to about
    ``n_rows`` records, hashed into blocks of about ``block_rows``.
    """
    blocks = max(1, math.ceil(n_rows / block_rows))
    paired = _pair_blocks(data.select("record_id", "num", "codes", "slots"), blocks, left_mask, right_mask)
    parts = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paired = paired.repartition(min(blocks * blocks, 4 * parts), "pair")

    def kernel(pdf):
        left, right = pdf[pdf["left"]], pdf[~pdf["left"]]
        if left.empty or right.empty:
            return pd.DataFrame({"record_id": pd.Series([], dtype="int64"),
                                 "sums": pd.Series([], dtype=object)})
        sums = distance_sums(_dense_part(left, spec), _dense_part(right, spec), _slot_onehot(right, n_slots))
        return pd.DataFrame({"record_id": left["record_id"].to_numpy(), "sums": list(sums)})

    out = paired.groupBy("pair").applyInPandas(kernel, "record_id long, sums array<double>")
    return out.groupBy("record_id").agg(
        F.array(*[F.sum(F.col("sums")[i]) for i in range(n_slots)]).alias("sums"))


def _cluster_sizes(data: DataFrame, ks: list[int]) -> np.ndarray:
    """Number of records in every cluster of every labelling."""
    slots = F.array(*[F.col("labels")[t] + F.lit(int(o)) for t, o in enumerate(np.cumsum([0] + list(ks[:-1])))])
    sizes = np.zeros(sum(ks))
    for r in data.select(F.explode(slots).alias("slot")).groupBy("slot").count().collect():
        sizes[r["slot"]] = r["count"]
    return sizes


def _members(labels: np.ndarray, ks: list[int]) -> np.ndarray:
    """0/1 columns of the clusters of all labellings."""
    members = np.zeros((len(labels), sum(ks)))
    members[np.arange(len(labels))[:, None], labels + np.cumsum([0] + list(ks[:-1]))] = 1.0
    return members


def _all_silhouettes(sums: np.ndarray, labels: np.ndarray, sizes: np.ndarray, ks: list[int]) -> np.ndarray:
    """Silhouettes under every labelling, a column each."""
    ends = np.cumsum(ks)[:-1]
    return np.stack([silhouettes(part, labels[:, t], size) for t, (part, size) in enumerate(
        zip(np.split(sums, ends, axis=1), np.split(sizes, ends)))], 1)


def _packed(data: DataFrame, spec: VectorSpec, n_labels: int, block_rows: int) -> DataFrame:
    """The records in blocks of up to ``block_rows``, a row each, with numbers in binary form."""

    def pack(batches):
        for b in batches:
            for part in (b.slice(s, block_rows) for s in range(0, b.num_rows, block_rows)):
                yield pa.RecordBatch.from_pydict({
                    "num": [_list_matrix(part.column("num"), spec.n_numeric, np.float64).tobytes()],
                    "codes": [_list_matrix(part.column("codes"), len(spec.offsets), np.int32).tobytes()],
                    "labels": [_list_matrix(part.column("labels"), n_labels, np.int8).tobytes()]})

    packed = data.select("num", "codes", "labels").mapInArrow(pack, "num binary, codes binary, labels binary")
    return stable(packed.select(F.monotonically_increasing_id().alias("block"), "*"))


def silhouette_scores(data: DataFrame, spec: VectorSpec, ks: list[int], block_rows: int = 2_000,
                      side_rows: int = 2_000_000) -> dict[int, float]:
    """Exact mean silhouette per labelling; ``data`` holds ``labels`` aligned with ``ks``.

    a = mean distance to the other members of the record's cluster; b = the
    least mean distance to another non-empty cluster; s = (b - a) / max(a, b),
    0 for singletons.

    Every record meets every other, in blocks of ``block_rows``. A task holds up to about ``side_rows``
    records of the other side. Where these are all, it scores its blocks itself, and nothing is shuffled but the
    blocks; otherwise so are their sums of distances, one for each part of the other side.
    """
    spark, sizes, n_labels = data.sparkSession, _cluster_sizes(data, ks), len(ks)
    blocks = _packed(data, spec, n_labels, block_rows)
    n = int(sizes.sum()) // n_labels
    sides = math.ceil(n / side_rows)
    left = blocks.repartition(4 * spark.sparkContext.defaultParallelism, "block")
    right = blocks.select(*[F.col(c).alias(f"other_{c}") for c in ("num", "codes", "labels")]).repartition(sides)

    def unpack(num: bytes, codes: bytes, labels: bytes) -> tuple[np.ndarray, np.ndarray]:
        labels = np.frombuffer(labels, np.int8).reshape(-1, n_labels).astype(np.int64)
        return expand(np.frombuffer(num).reshape(len(labels), -1), np.frombuffer(codes, np.int32).reshape(len(labels), -1), spec), labels

    def meet(batches):
        block, x, labels, sums = None, None, None, None
        for b in batches:
            for row in range(b.num_rows):
                at, *columns = (b.column(i)[row].as_py() for i in range(b.num_columns))
                if at != block:
                    if block is not None:
                        yield block, labels, sums
                    block, (x, labels) = at, unpack(*columns[:3])
                    sums = np.zeros((len(x), len(sizes)))
                y, others = unpack(*columns[3:])
                sums += distance_sums(x, y, _members(others, ks))
        if block is not None:
            yield block, labels, sums

    def score_whole(batches):
        for _, labels, sums in meet(batches):
            yield pa.RecordBatch.from_pydict({"total": [_all_silhouettes(sums, labels, sizes, ks).sum(0).tolist()]})

    def sums_of_part(batches):
        for block, labels, sums in meet(batches):
            yield pa.RecordBatch.from_pydict({"block": [block], "labels": [labels.astype(np.int8).tobytes()], "sums": [sums.tobytes()]})

    def score(parts: pd.DataFrame) -> pd.DataFrame:
        labels = np.frombuffer(parts["labels"].iloc[0], np.int8).reshape(-1, n_labels).astype(np.int64)
        sums = np.sum([np.frombuffer(part) for part in parts["sums"]], axis=0).reshape(len(labels), -1)
        return pd.DataFrame({"total": [_all_silhouettes(sums, labels, sizes, ks).sum(0).tolist()]})

    pairs = left.crossJoin(right.hint("shuffle_replicate_nl"))
    if sides == 1:
        totals = pairs.mapInArrow(score_whole, "total array<double>")
    else:
        totals = pairs.mapInArrow(sums_of_part, "block long, labels binary, sums binary").groupBy("block").applyInPandas(
            score, "total array<double>")
    row = totals.agg(*[F.sum(F.col("total")[t]) for t in range(n_labels)]).first()
    blocks.unpersist()
    return {k: float(row[t]) / n for t, k in enumerate(ks)}


def _hash_uniform(seed: int):
    return F.shiftrightunsigned(F.xxhash64("record_id", F.lit(seed)), 11) / F.lit(float(1 << 53))


def estimate_silhouette(data: DataFrame, spec: VectorSpec, ks: list[int], scored_rows: int = 2_000,
                        reference_rows: int = 20_000, block_rows: int = 3000, seed: int = 42):
    """Silhouette estimated at bounded cost, whatever the number of records.

    About ``scored_rows`` records (a hash sample) are scored; their mean
    distances to each cluster are estimated from an independent hash sample
    of about ``reference_rows`` records, so the work is scored x reference
    distances. Cluster sizes for singletons come from the full data. With
    both sizes at least n the result is the exact silhouette. Returns
    (scores per k, number of scored records, number of reference records).
    """
    offsets = np.cumsum([0] + list(ks))
    n_slots = int(offsets[-1])
    slot_expr = F.array(*[F.col("labels")[t] + F.lit(int(offsets[t])) for t in range(len(ks))])
    n = data.count()
    fl, fr = min(1.0, scored_rows / max(n, 1)), min(1.0, reference_rows / max(n, 1))
    left_mask = _hash_uniform(seed) < F.lit(fl) if fl < 1.0 else F.lit(True)
    right_mask = _hash_uniform(seed + 1) < F.lit(fr) if fr < 1.0 else F.lit(True)
    prepared = data.select("record_id", "num", "codes", "labels", slot_expr.alias("slots"),
                           right_mask.alias("in_ref"), left_mask.alias("scored"))
    counts = prepared.select(F.explode("slots").alias("slot"), "in_ref").groupBy("slot").agg(
        F.count(F.lit(1)).alias("all"), F.count(F.when(F.col("in_ref"), True)).alias("ref")).collect()
    full, ref = np.zeros(n_slots), np.zeros(n_slots)
    for r in counts:
        full[r["slot"]], ref[r["slot"]] = r["all"], r["ref"]
    n_left = prepared.where("scored").count()
    n_right = prepared.where("in_ref").count()
    sums = silhouette_sums(prepared, spec, n_slots, F.col("scored"), F.col("in_ref"), max(n_left, n_right), block_rows)
    joined = sums.join(prepared.select("record_id", "labels", "in_ref"), "record_id")
    scores = []
    for t, k in enumerate(ks):
        own = F.col("labels")[t]
        lit_arr = lambda v: F.array(*[F.lit(float(v[offsets[t] + c])) for c in range(k)])
        own_full = F.element_at(lit_arr(full), own + 1)
        own_ref = F.element_at(lit_arr(ref), own + 1) - F.col("in_ref").cast("double")
        a = F.element_at(F.col("sums"), own + F.lit(int(offsets[t])) + 1) / own_ref
        others = [F.when(own != F.lit(c), F.col("sums")[int(offsets[t] + c)]
                         / F.lit(float(ref[offsets[t] + c])))
                  for c in range(k) if ref[offsets[t] + c] > 0]
        if not others:
            scores.append(F.lit(None).cast("double").alias(f"s{t}"))
            continue
        b = F.least(*others) if len(others) > 1 else others[0]
        s = (F.when(own_full <= 1, F.lit(0.0))
             .when(own_ref <= 0, F.lit(None).cast("double"))
             .when((a == 0) & (b == 0), F.lit(0.0))
             .otherwise((b - a) / F.greatest(a, b)))
        scores.append(F.avg(s).alias(f"s{t}"))
    row = joined.agg(*scores).first()
    return ({k: (None if row[f"s{t}"] is None else float(row[f"s{t}"])) for t, k in enumerate(ks)},
            n_left, n_right)


def _scored_against_all(data: DataFrame, drawn: list, spec: VectorSpec, ks: list[int], sizes: np.ndarray) -> np.ndarray:
    """Silhouettes of the ``drawn`` records, a column per labelling: each is compared with every record.

    They are exact where all records are drawn. Where they stand for others, distances have single
    precision: its errors are far below what the draw leaves open.
    """
    precision = np.float64 if len(drawn) * len(ks) == sizes.sum() else np.float32
    num = np.array([r["num"] for r in drawn], dtype=np.float64).reshape(len(drawn), spec.n_numeric)
    codes = np.array([r["codes"] for r in drawn], dtype=np.int64).reshape(len(drawn), len(spec.offsets))
    x = expand(num, codes, spec).astype(precision)

    def kernel(batches):
        sums = np.zeros((len(x), len(sizes)))
        for b in batches:
            members = _members(_list_matrix(b.column("labels"), len(ks), np.int64), ks)
            sums += distance_sums(x, batch_vectors(b, spec).astype(precision), members.astype(precision))
        yield pa.RecordBatch.from_pydict({"blob": [sums.tobytes()]}, schema=pa.schema([("blob", pa.binary())]))

    sums = _tree_sum(data.select("num", "codes", "labels"), kernel, len(x) * len(sizes)).reshape(len(x), -1)
    return _all_silhouettes(sums, np.array([r["labels"] for r in drawn]), sizes, ks)


def leading_k(data: DataFrame, spec: VectorSpec, ks: list[int], step: int = 8_000, tolerance: float = 0.005,
              sure: float = 3.0, seed: int = 42) -> tuple[int, dict[int, float]]:
    """The ``k`` with the best silhouette, and the scores, without comparing all pairs of records.

    ``data`` holds ``labels`` aligned with ``ks``. Random records, ``step`` more in each round,
    get their silhouettes against all records under every labelling. That ends once the leader's
    lead over each rival is certain, or certainly below ``tolerance``: by ``sure``
    standard errors of the difference on the same records. How many records that takes
    depends on the scores, not on the size of the table; up to ``step`` records are scored all.
    Ties go to the smaller ``k``.
    """
    n, sizes = data.count(), _cluster_sizes(data, ks)
    share, low, scores = step / max(n, 1), 0.0, np.zeros((0, len(ks)))
    while low < 1.0:
        high = low + share if low + share < 1.0 else 1.0
        drawn = data.where((_hash_uniform(seed) >= low) & (_hash_uniform(seed) < high)).select("num", "codes", "labels").collect()
        low = high
        if drawn:
            scores = np.vstack([scores, _scored_against_all(data, drawn, spec, ks, sizes)])
        if len(scores) > 1:
            best = int(scores.mean(0).argmax())
            lead = scores[:, [best]] - scores
            mean, error = lead.mean(0), sure * lead.std(0, ddof=1) / np.sqrt(len(scores))
            if np.all((np.arange(len(ks)) == best) | (mean > error) | (mean + error < tolerance)):
                break
    means = scores.mean(0)
    return ks[int(means.argmax())], {k: float(m) for k, m in zip(ks, means)}


# --- cluster summaries (column expressions) -----------------------------------

def round_half_even(c, places: int):
    """Round the exact value of a double; only exact ties go to the even digit.

    Scaling may round a value to a tie that it is not (2.675 is a little less). The
    error of that product, exact from the two halves of the double, tells which side it is on.
    """
    scale = F.lit(float(10 ** places))
    scaled = c * scale
    wide = c * F.lit(float((1 << 27) + 1))
    high = wide - (wide - c)
    error = (high * scale - scaled) + (c - high) * scale
    near = (F.when((scaled - F.floor(scaled) != 0.5) | (error == 0), F.rint(scaled))
            .when(error < 0, F.floor(scaled)).otherwise(F.ceil(scaled)))
    return near / scale


AT_RISK = "At-risk / needs academic support"
HIGHER = "Higher-performing / stable"
MIXED = "Mixed-performance / monitor"


def cluster_summary(labelled: DataFrame, label: str = "Cluster") -> DataFrame:
    """Mean GPA, attendance and workload per cluster, rounded half-even to 2 places."""
    return labelled.groupBy(label).agg(
        round_half_even(F.avg("GPA"), 2).alias("GPA"),
        round_half_even(F.avg("Attendance"), 2).alias("Attendance"),
        round_half_even(F.avg("Workload"), 2).alias("Workload")).orderBy(label)


def interpret_clusters(summary: DataFrame, label: str = "Cluster") -> DataFrame:
    """Label clusters by comparing rounded means with the mean of cluster means.

    The baseline is the plain mean over summary rows (not weighted by size);
    workload is not consulted. The summary has one row per cluster, so the
    window over all rows is tiny.
    """
    from pyspark.sql import Window
    w = Window.partitionBy()
    g_base, a_base = F.avg("GPA").over(w), F.avg("Attendance").over(w)
    interp = (F.when((F.col("GPA") < g_base) & (F.col("Attendance") < a_base), F.lit(AT_RISK))
              .when((F.col("GPA") >= g_base) & (F.col("Attendance") >= a_base), F.lit(HIGHER))
              .otherwise(F.lit(MIXED)))
    return summary.withColumn("Interpretation", interp).orderBy(label)
