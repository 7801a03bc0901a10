"""Quality rules: robust multivariate outliers among text statistics.

Each document is described by four transformed statistics. For every language
and source the centre and covariance of the well-behaved majority are estimated
(minimum covariance determinant), and documents far from that centre by
Mahalanobis distance are rejected.

Several starts are refined in concentration steps over *all* documents until their
determinants settle, and each group keeps the one with the least determinant.
Distances under the current estimate are put into logarithmic bins, and the bins that
hold the nearest documents give the next estimate. A step therefore needs one
map-side-combined aggregate over (group, start, bin), however large a group is.
Sums are taken over whole numbers, so a rerun gives the same estimates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwise.llm.scratch import free_name, written
from cohortwise.llm.textstats import STATISTICS, text_statistics

SHORTEST = 50  # words of the shortest text that is judged by its distance
#: Transformed statistics: name, and how much one chance event adds to the count behind it. The
#: first repetition of three words makes six words repeated.
EVENTS = {"word_length": 1, "symbols": 1, "duplicate_lines": 1, "repeated_words": 6}
#: The smallest standard deviation of each: what chance alone gives the shortest text. The root
#: of a rate that rests on Poisson events of size m in n words deviates by sqrt(m / n) / 2.
FEATURES = {name: math.sqrt(size / SHORTEST) / 2 for name, size in EVENTS.items()}
UNIT = 1000  # features are rounded to thousandths and summed as whole numbers
BINS_PER_E = 32
PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def _statistics(texts: pd.Series) -> pd.DataFrame:
    rows = [text_statistics(text) for text in texts]
    return pd.DataFrame(np.array(rows, np.int64).reshape(-1, len(STATISTICS)), columns=STATISTICS)


def chi_square_cdf(x: float, freedom: int) -> float:
    """Chi-square distribution function for an even number of degrees of freedom."""
    half = x / 2
    return 1 - math.exp(-half) * sum(half**k / math.factorial(k) for k in range(freedom // 2))


def chi_square_quantile(probability: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cdf(middle, freedom) < probability else (low, middle)
    return high


def _features(s: Column) -> list[Column]:
    words = F.greatest(s["n_words"], F.lit(1)).cast("double")
    values = [F.log(F.greatest(s["word_chars"] / words, F.lit(1.0))), F.sqrt(s["n_symbols"] / words),
              F.sqrt(s["n_dup_lines"] / words), F.sqrt(s["n_repeat_words"] / words)]
    return [F.round(v * UNIT).cast("long").alias(name) for v, name in zip(values, FEATURES, strict=True)]


def _distance(x: list[Column], centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance; ``inverse`` holds the upper triangle in the order of PAIRS."""
    gap = [v / UNIT - centre[i] for i, v in enumerate(x)]
    terms = [gap[i] * gap[j] * inverse[k] * (1 if i == j else 2) for k, (i, j) in enumerate(PAIRS)]
    return sum(terms[1:], terms[0])


def _solver(keys: Sequence[str], spread: float):
    """Turns summed moments (one row per group) into centres and inverse covariances."""
    floors = np.array(list(FEATURES.values()))
    upper = tuple(np.array(PAIRS).T)
    d = len(floors)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            n = pdf["n"].to_numpy(float)
            first = np.stack(pdf["first"]).reshape(-1, d) / UNIT / n[:, None]
            second = np.stack(pdf["second"]).reshape(-1, len(PAIRS)) / UNIT**2 / n[:, None]
            square = np.zeros((len(pdf), d, d))
            square[:, upper[0], upper[1]] = second
            square[:, upper[1], upper[0]] = second
            covariance = (square - first[:, :, None] * first[:, None, :]) * spread
            covariance += np.diag(floors**2)
            inverse = np.linalg.inv(covariance)[:, upper[0], upper[1]]
            yield pdf[list(keys)].assign(centre=list(first), inverse=list(inverse), size=np.linalg.slogdet(covariance)[1])

    return solve


def _starts(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Three first estimates for every group: around the median with the smallest deviations or
    those of the middle half, and around the mean with the deviations of all documents."""
    floors = list(FEATURES.values())
    n = F.count("*")
    found = points.groupBy(*keys).agg(
        F.array(*[F.percentile_approx(name, [0.25, 0.5, 0.75], 1000) for name in FEATURES]).alias("quartiles"),
        F.array(*[F.sum(name) / n / UNIT for name in FEATURES]).alias("mean"),
        F.array(*[F.sum(F.col(name) * F.col(name)) / n / UNIT**2 for name in FEATURES]).alias("square"))
    at = range(len(floors))
    middle = [F.col("quartiles")[i][1] / UNIT for i in at]
    half = [(F.col("quartiles")[i][2] - F.col("quartiles")[i][0]) / UNIT / 1.349 for i in at]  # 1.349 deviations in a normal sample
    every = [F.greatest(F.col("square")[i] - F.col("mean")[i] * F.col("mean")[i], F.lit(0.0)) for i in at]

    def estimate(start: int, centre: list[Column], variances: list[Column]) -> Column:
        inverse = [1 / (variances[i] + floors[i]**2) if i == j else F.lit(0.0) for i, j in PAIRS]
        return F.struct(F.lit(start).alias("start"), F.array(*centre).alias("centre"), F.array(*inverse).alias("inverse"),
                        F.lit(math.inf).alias("size"))

    return found.select(*keys, F.inline(F.array(
        estimate(0, middle, [F.lit(0.0)] * len(floors)), estimate(1, middle, [h * h for h in half]),
        estimate(2, [F.col("mean")[i] for i in at], every))))


def fit_robust_estimates(points: DataFrame, keys: Sequence[str], *, share: float = 0.75,
                         prior: int = 100, most_steps: int = 20, settled: float = 0.01) -> DataFrame:
    """Centre and inverse covariance of the best-behaved ``share`` of each group.

    ``points`` holds the key columns and FEATURES as whole numbers (see UNIT). The
    first key is the wider group: its moments count as ``prior`` more documents in
    each of its groups, so small groups lean on it instead of following a handful of
    rows. Null keys form groups of their own. Concentration steps go on until no start's
    least logarithm of a determinant falls by more than ``settled``, or for ``most_steps``.
    Returns the keys, ``centre``, ``inverse`` and ``size``, the logarithm of the covariance's determinant.
    """
    d = len(FEATURES)
    q = chi_square_quantile(share, d)
    consistent = share / chi_square_cdf(q, d + 2)
    types = dict(points.dtypes)
    runs = [*keys, "start"]
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keys), "start int",
                        "centre array<double>", "inverse array<double>", "size double"])
    x = [F.col(name) for name in FEATURES]
    tried = estimates = written(_starts(points, keys), "estimates")
    for _ in range(most_steps):
        distance = _distance(x, F.col("centre"), F.col("inverse"))
        binned = (with_estimates(points, estimates, keys)
                  .groupBy(*runs, F.floor(F.log1p(distance) * BINS_PER_E).alias("bin"))
                  .agg(F.count("*").alias("n"), *[F.sum(v).alias(f"s{i}") for i, v in enumerate(x)],
                       *[F.sum(x[i] * x[j]).alias(f"p{k}") for k, (i, j) in enumerate(PAIRS)]))
        group = Window.partitionBy(*runs)
        nearer = F.sum("n").over(group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))
        inside = (binned.withColumn("nearer", F.coalesce(nearer, F.lit(0)))
                  .withColumn("all", F.sum("n").over(group))
                  .filter(F.col("nearer") < F.col("all") * share))
        sums = ["n", *(f"s{i}" for i in range(d)), *(f"p{k}" for k in range(len(PAIRS)))]
        own = inside.groupBy(*runs).agg(*[F.sum(c).cast("double").alias(c) for c in sums])
        around = Window.partitionBy(keys[0], "start")
        share_of_wide = [(F.col(c) + prior * F.sum(c).over(around) / F.sum("n").over(around)).alias(c)
                         for c in sums]
        moments = own.select(*runs, *share_of_wide).select(
            *runs, "n", F.array(*sums[1:d + 1]).alias("first"), F.array(*sums[d + 1:]).alias("second"))
        estimates = written(moments.mapInPandas(_solver(runs, consistent), schema), "estimates")
        least = tried.groupBy(*[F.col(k).alias(f"__{k}") for k in runs]).agg(F.min("size").alias("least"))
        same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in runs]
        at_rest = estimates.join(least, same).filter(F.col("size") < F.col("least") - settled).isEmpty()
        tried = tried.union(estimates)
        if at_rest:
            break
    best = F.min(F.struct("size", "start", "centre", "inverse")).alias("best")
    return tried.groupBy(*keys).agg(best).select(*keys, "best.centre", "best.inverse", "best.size")


def with_estimates(points: DataFrame, estimates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on equal keys, null meeting null."""
    right = estimates.select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)],
                             *[c for c in estimates.columns if c not in keys])
    same = [points[k].eqNullSafe(right[f"__key{i}"]) for i, k in enumerate(keys)]
    return points.join(right, same).drop(*[f"__key{i}" for i in range(len(keys))])


def judge_quality(docs: DataFrame, *, text: str = "text", keys: Sequence[str] = ("lang", "source"),
                  carry: Sequence[str] | None = None, min_words: int = SHORTEST,
                  max_repeated: float = 0.5, probability: float = 0.9999) -> DataFrame:
    """Columns ``carry`` (default: all) of every document, and a struct ``quality``.

    The struct holds the word statistics, ``base_failed`` (fewer than ``min_words``
    words, or more than ``max_repeated`` of them in repeated three-word windows),
    ``distance`` (squared Mahalanobis distance from the document's language and
    source) and ``kept``: not failed, and no farther than the chi-square quantile of
    ``probability``. If ``docs`` already has a column of that name, underscores are
    added to the new one; it is always the last.

    Null and empty texts have no words and fail. Documents that fail take no part in
    the estimates. Null languages and sources are groups of their own. Repeated rows
    are judged alike. An empty table gives an empty result.
    """
    carried = list(docs.columns if carry is None else carry)
    frame = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carried)],
                        *[F.col(f"`{k}`").alias(f"k{i}") for i, k in enumerate(keys)],
                        _statistics(F.col(f"`{text}`")).alias("s"))
    s = F.col("s")
    failed = (s["n_words"] < min_words) | (s["n_repeat_words"] > max_repeated * s["n_words"])
    names = [f"k{i}" for i in range(len(keys))]
    frame = written(frame.select("*", failed.alias("base_failed"), *_features(s)), "text-statistics")
    points = frame.filter(~F.col("base_failed")).select(*names, *FEATURES)
    estimates = fit_robust_estimates(points, names)
    right = estimates.select(*[F.col(k).alias(f"e{k}") for k in names], "centre", "inverse")
    judged = frame.join(right, [frame[k].eqNullSafe(right[f"e{k}"]) for k in names], "left")
    distance = _distance([F.col(name) for name in FEATURES], F.col("centre"), F.col("inverse"))
    limit = chi_square_quantile(probability, len(FEATURES))
    verdict = F.struct(*[s[name].alias(name) for name in STATISTICS], "base_failed",
                       distance.alias("distance"),
                       (~F.col("base_failed") & F.coalesce(distance <= limit, F.lit(False))).alias("kept"))
    return judged.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(carried)],
                         verdict.alias(free_name(docs, "quality")))
