"""Scoring every record: memberships, chained rules, final metrics, decision.

Scoring is per-row column arithmetic after the cohort statistics are fitted,
so the whole step is one narrow stage: no shuffle, no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.fuzzy import membership
from cohortwise.operators import features as feat
from cohortwise.operators.rules import forward_chain, maximum_method, union_method
from cohortwise.presets import student

FINAL_METRICS = ["UrgentIntervention_CV", "NormalIntervention_CV", "Maximum_Method", "Union_Method"]


def fuzzify(df: DataFrame, variables: dict = student.FUZZY_VARIABLES) -> DataFrame:
    """Add one membership-degree column per fuzzy set of every variable."""
    return df.withColumns({
        name: membership(shape, source, *params)
        for source, sets in variables.items() for name, shape, params in sets
    })


def final_aggregation(chained: DataFrame, urgent: str = "UrgentIntervention",
                      normal: str = "NormalIntervention") -> DataFrame:
    """The two final certainties and their maximum and union combinations."""
    return chained.withColumns({
        "UrgentIntervention_CV": F.col(urgent),
        "NormalIntervention_CV": F.col(normal),
        "Maximum_Method": maximum_method(urgent, normal),
        "Union_Method": union_method(urgent, normal),
    })


def final_decision(df: DataFrame) -> DataFrame:
    """Urgent when the urgent certainty is at least the normal one.

    With no evidence at all both certainties are 0 and the record is urgent;
    ``has_evidence`` tells such records apart from real urgent cases.
    """
    u, n = F.col("UrgentIntervention_CV"), F.col("NormalIntervention_CV")
    return df.withColumns({
        "Decision": F.when(u >= n, F.lit(student.URGENT)).otherwise(F.lit(student.NORMAL)),
        "has_evidence": (u > 0) | (n > 0),
    })


def score_features(normalized: DataFrame, rules=None) -> DataFrame:
    """Score a frame that already holds the three ``*_norm`` inputs."""
    rules = rules or student.default_rules()
    chained = forward_chain(fuzzify(normalized), rules)
    return final_decision(final_aggregation(chained))


def domain_features(cohort: DataFrame, stats: feat.DomainStats | None = None,
                    intake: DataFrame | None = None):
    """Filled and normalised domain features, plus the statistics used.

    ``cohort`` holds distinct records. When ``stats`` is not given it is fitted
    on ``cohort`` itself; ``intake``, the same records before exact copies were
    collapsed, lets the maximum be taken without a shuffle.
    """
    raw = feat.raw_domain(cohort)
    stats = stats or feat.fit_domain_stats(raw, intake)
    return feat.normalize(feat.apply_domain_stats(raw, stats)), stats


SCORE_COLUMNS = [
    "GPA", "Attendance", "Workload", "gpa_norm", "attendance_norm", "workload_norm",
    *student.MEMBERSHIP_COLUMNS, *student.RISK_CONCLUSIONS,
    *FINAL_METRICS, "Decision", "has_evidence",
]


def score_records(cohort: DataFrame, stats: feat.DomainStats | None = None,
                  rules=None, intake: DataFrame | None = None) -> DataFrame:
    """Every input column plus features, memberships, rule values and decision.

    Callers select what they need; Catalyst prunes the rest from the plan.
    """
    normalized, _ = domain_features(cohort, stats, intake)
    return score_features(normalized, rules)


def score_cohort(cohort: DataFrame, keys=("record_id", "student_id", "school", "term"),
                 stats: feat.DomainStats | None = None, rules=None) -> DataFrame:
    """Score every distinct record in one pass, statistics over the whole cohort."""
    return score_records(cohort, stats, rules).select(*keys, *SCORE_COLUMNS)


def explained_columns(rules=None) -> list[str]:
    """Columns every advising output is built from: scores plus each rule's FV and CV."""
    from cohortwise.operators.rules import cv_col, fv_col
    rules = rules or student.default_rules()
    return [*SCORE_COLUMNS, *student.FINAL_CONCLUSIONS,
            *[c for r in rules for c in (fv_col(r), cv_col(r))]]
