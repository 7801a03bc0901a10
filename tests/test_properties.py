"""Property checks: degrees stay in [0, 1], union dominates maximum, order does not matter."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwise.functions.fuzzy import left_shoulder, right_shoulder, triangular
from cohortwise.operators.rules import union_method
from cohortwise.operators.scoring import score_records

unit = st.floats(min_value=-0.5, max_value=1.5, allow_nan=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(unit, min_size=1, max_size=20))
def test_degrees_in_unit_interval(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for r in df.select(left_shoulder("x", 0.25, 0.5).alias("a"),
                       triangular("x", 0.35, 0.6, 0.8).alias("b"),
                       right_shoulder("x", 0.65, 0.85).alias("c")).collect():
        assert all(0.0 <= v <= 1.0 for v in r)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1, allow_nan=False), min_size=1, max_size=6))
def test_union_at_least_maximum(spark, values):
    r = spark.range(1).select(union_method(*[F.lit(v) for v in values]).alias("u")).first()
    assert max(values) - 1e-12 <= r["u"] <= 1.0 + 1e-12


def test_scores_survive_repartitioning(spark, sf0001):
    from cohortwise.plans.advising import cohort
    base = cohort(spark, sf0001)
    a = {r["record_id"]: r["Union_Method"] for r in score_records(base).collect()}
    b = {r["record_id"]: r["Union_Method"] for r in score_records(base.repartition(7)).collect()}
    assert a == b
