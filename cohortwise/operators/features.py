"""Domain features: GPA, attendance and workload, filled and normalised.

Statistics are fitted once over the whole cohort (maximum absences, exact
medians) and applied as literals, so a later filter on the scored rows never
changes them. Fitting runs two small global aggregates whose results are a
handful of scalars; the rows themselves never shuffle for scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.numeric import clip01, coerce_numeric, null_non_finite
from cohortwise.session import stable

DOMAIN_COLUMNS = ("GPA", "Attendance", "Workload")
NORM_COLUMNS = ("gpa_norm", "attendance_norm", "workload_norm")


def raw_domain(df: DataFrame) -> DataFrame:
    """Add unfilled ``GPA``, ``absences_clean`` and ``Workload`` columns.

    GPA = (G1 + G2 + G3) / 3 / 5 on parsed grades, null if any grade is.
    Workload = studytime as a double. Absences lose NaN and infinities.
    """
    g1, g2, g3 = (coerce_numeric(g) for g in ("G1", "G2", "G3"))
    return df.withColumns({
        "GPA": (g1 + g2 + g3) / F.lit(3.0) / F.lit(5.0),
        "absences_clean": null_non_finite("absences"),
        "Workload": F.col("studytime").cast("double"),
    })


def attendance_expr(absences, max_absences) -> F.Column:
    """100 - absences / m * 60, where m = max(largest absences, 1)."""
    a = F.col(absences) if isinstance(absences, str) else absences
    m = max_absences if isinstance(max_absences, F.Column) else F.lit(float(max_absences))
    return F.lit(100.0) - a / m * F.lit(60.0)


@dataclass(frozen=True)
class DomainStats:
    """Cohort-wide statistics behind the domain features."""

    max_absences: float
    gpa_median: float
    attendance_median: float
    workload_median: float


def fit_max_absences(raw: DataFrame) -> float:
    """m = the larger of 1 and the largest finite absences value."""
    top = raw.agg(F.max("absences_clean")).first()[0]
    return max(float(top), 1.0) if top is not None else 1.0


def fit_domain_stats(raw: DataFrame, max_source: DataFrame | None = None) -> DomainStats:
    """Fit statistics on a frame from :func:`raw_domain` (distinct records).

    ``max_source`` may supply the largest absences from the intake before
    exact copies were collapsed: copies cannot change a maximum, and that
    aggregate then needs no shuffle. A column with no value at all cannot be
    filled, and raises an error naming it instead of letting nulls reach the
    rules.
    """
    m = fit_max_absences(raw_domain(max_source) if max_source is not None else raw)
    row = raw.agg(
        F.median("GPA").alias("GPA"),
        F.median(attendance_expr("absences_clean", m)).alias("Attendance"),
        F.median("Workload").alias("Workload"),
    ).first()
    empty = [c for c in DOMAIN_COLUMNS if row[c] is None]
    if empty:
        raise ValueError("No non-null values to take a median of in: " + ", ".join(empty))
    return DomainStats(m, float(row["GPA"]), float(row["Attendance"]), float(row["Workload"]))


def apply_domain_stats(raw: DataFrame, stats: DomainStats) -> DataFrame:
    """Attendance from the fitted maximum, then median fills for all three."""
    att = attendance_expr("absences_clean", stats.max_absences)
    return raw.withColumns({
        "GPA": F.coalesce(F.col("GPA"), F.lit(stats.gpa_median)),
        "Attendance": F.coalesce(att, F.lit(stats.attendance_median)),
        "Workload": F.coalesce(F.col("Workload"), F.lit(stats.workload_median)),
    })


def normalize(df: DataFrame) -> DataFrame:
    """Unit-interval inputs for fuzzy scoring, each clipped to [0, 1]."""
    return df.withColumns({
        "gpa_norm": clip01(F.col("GPA") / F.lit(4.0)),
        "attendance_norm": clip01(F.col("Attendance") / F.lit(100.0)),
        "workload_norm": clip01((F.col("Workload") - F.lit(1.0)) / F.lit(3.0)),
    })


def attach_small(big: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a per-group table onto ``big`` on ``keys``, null-safe.

    Adaptive execution knows the table's bytes by then: it broadcasts a small
    one and otherwise splits the partitions of hot groups.
    """
    small = small.withColumnsRenamed({k: f"__k_{k}" for k in keys})
    cond = [big[k].eqNullSafe(small[f"__k_{k}"]) for k in keys]
    return big.join(small, on=cond, how="left").drop(*[f"__k_{k}" for k in keys])


def apply_grouped_domain_stats(raw: DataFrame, keys: list[str], fallback: DomainStats | None) -> DataFrame:
    """Domain features with every statistic taken within each group of ``keys``.

    Both the maximum absences and the medians are grouped aggregates (with a
    map-side partial step, so one hot group does not land on one task) joined
    back as small tables. A group without any value in a column fills that
    column's gaps with the cohort-wide median from ``fallback``; without a
    fallback such a group is an error that names it.
    """
    maxes = raw.groupBy(*keys).agg(
        F.coalesce(F.greatest(F.max("absences_clean"), F.lit(1.0)), F.lit(1.0)).alias("__m"))
    with_att = attach_small(raw, maxes, keys).withColumn(
        "Attendance", attendance_expr("absences_clean", F.col("__m"))).drop("__m")
    medians = with_att.groupBy(*keys).agg(
        F.median("GPA").alias("__gpa_med"),
        F.median("Attendance").alias("__att_med"),
        F.median("Workload").alias("__wl_med"))
    if fallback is None:
        medians = stable(medians)
        lacking = medians.where("__gpa_med is null or __att_med is null or __wl_med is null").first()
        if lacking is not None:
            empty = [c for c, m in zip(DOMAIN_COLUMNS, lacking[len(keys):]) if m is None]
            group = ", ".join(f"{k} {lacking[k]}" for k in keys)
            raise ValueError(f"No non-null values to take a median of in {group}: " + ", ".join(empty))
    spare = (fallback.gpa_median, fallback.attendance_median, fallback.workload_median) if fallback else (None,) * 3
    out = attach_small(with_att, medians, keys)
    return out.withColumns({
        c: F.coalesce(c, median, F.lit(value).cast("double"))
        for c, median, value in zip(DOMAIN_COLUMNS, ("__gpa_med", "__att_med", "__wl_med"), spare)
    }).drop("__gpa_med", "__att_med", "__wl_med")
