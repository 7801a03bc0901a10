"""Scoring: memberships, rules, chaining, aggregation and decisions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortwise.functions.fuzzy import fuzzy_and, fuzzy_not, fuzzy_or, left_shoulder, right_shoulder, triangular
from cohortwise.plans import advising
from cohortwise.operators.rules import Rule, fact, forward_chain, rule_layers, trace_rows, union_method
from cohortwise.operators.scoring import score_records
from cohortwise.presets import student
from cohortwise.sources.intake import validate_intake

SCHEMA = "record_id long, student_id long, school string, term string, studytime int, absences double, G1 string, G2 string, G3 string"


def _cohort(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _row(i, grade_sum, absences, studytime):
    # Grades are split so that only their sum matters for GPA.
    g1 = grade_sum // 3
    g2 = grade_sum // 3
    g3 = grade_sum - g1 - g2
    return (i, i, "SCH0001", "2023-1", studytime, float(absences), str(g1), str(g2), str(g3))


def test_breakpoints(spark):
    df = spark.createDataFrame([(x,) for x in (0.25, 0.5, 0.35, 0.6, 0.8, 0.65, 0.85, 0.4)], "x double")
    out = df.select("x", left_shoulder("x", 0.25, 0.5).alias("l"),
                    triangular("x", 0.35, 0.6, 0.8).alias("t"),
                    right_shoulder("x", 0.65, 0.85).alias("r")).collect()
    got = {r["x"]: (r["l"], r["t"], r["r"]) for r in out}
    assert got[0.25][0] == 1.0 and got[0.5][0] == 0.0
    assert got[0.35][1] == 0.0 and got[0.6][1] == 1.0 and got[0.8][1] == 0.0
    assert got[0.65][2] == 0.0 and got[0.85][2] == 1.0
    assert math.isclose(got[0.4][0], 0.4)


def test_connectives(spark):
    df = spark.createDataFrame([(0.2, 0.7)], "a double, b double")
    r = df.select(fuzzy_and("a", "b").alias("x"), fuzzy_or("a", "b").alias("y"),
                  fuzzy_not("a").alias("z"), fuzzy_and("a").alias("w")).first()
    assert (r["x"], r["y"], r["w"]) == (0.2, 0.7, 0.2)
    assert math.isclose(r["z"], 0.8)


@pytest.mark.parametrize("values,expected", [([], 0.0), ([0.5, 0.5], 0.75), ([0.5, 0.5, 0.5], 0.875)])
def test_union_fold(spark, values, expected):
    r = spark.range(1).select(union_method(*[F.lit(v) for v in values]).alias("u")).first()
    assert math.isclose(r["u"], expected)


def test_cycle_is_an_error():
    rules = [Rule("A", fact("Y"), "X", 1.0),
             Rule("B", fact("X"), "Y", 1.0)]
    with pytest.raises(ValueError, match="Circular"):
        rule_layers(rules)


def test_consumer_waits_for_every_producer(spark):
    # Two producers of C at different depths: the consumer must see both.
    rules = [
        Rule("P1", fact("x"), "A", 1.0),
        Rule("P2", fact("A"), "C", 0.5),
        Rule("P3", fact("x"), "C", 0.9),
        Rule("Q", fact("C"), "D", 1.0),
    ]
    out = forward_chain(spark.createDataFrame([(0.4,)], "x double"), rules).first()
    assert math.isclose(out["C"], 0.36) and math.isclose(out["D"], 0.36)


def test_rule_order_does_not_change_results(spark):
    rows = [_row(1, 27, 2, 3), _row(2, 26, 56, 2), _row(3, 28, 75, 2), _row(4, 35, 40, 3)]
    df = _cohort(spark, rows)
    base = score_records(df, rules=student.default_rules()).orderBy("record_id").collect()
    rev = score_records(df, rules=list(reversed(student.default_rules()))).orderBy("record_id").collect()
    for a, b in zip(base, rev):
        assert a["UrgentIntervention_CV"] == b["UrgentIntervention_CV"]
        assert a["NormalIntervention_CV"] == b["NormalIntervention_CV"]


def test_golden_student(spark):
    # Golden rows with known results: the record with 75 absences sets the
    # attendance scale for all of them.
    rows = [_row(1, 17, 6, 2), _row(25, 27, 2, 3), _row(48, 58, 4, 4), _row(184, 26, 56, 2),
            _row(277, 28, 75, 2), _row(316, 35, 40, 3)]
    scored = {r["record_id"]: r for r in score_records(_cohort(spark, rows)).collect()}
    s = scored[25]
    assert math.isclose(s["gpa_norm"], 0.45)
    assert math.isclose(s["attendance_norm"], 0.9840000000000001)
    assert math.isclose(s["workload_norm"], 0.6666666666666666)
    assert math.isclose(s["gpa_low"], 0.2) and math.isclose(s["gpa_medium"], 0.4)
    assert s["attendance_high"] == 1.0
    assert math.isclose(s["workload_high"], 0.08333333333333305, abs_tol=1e-12)
    assert math.isclose(s["UrgentIntervention_CV"], 0.07124999999999976, abs_tol=1e-15)
    assert s["NormalIntervention_CV"] == 0.0
    assert s["Decision"] == student.URGENT
    assert math.isclose(scored[184]["UrgentIntervention_CV"], 0.240667, abs_tol=1e-6)
    assert math.isclose(scored[184]["NormalIntervention_CV"], 0.240833, abs_tol=1e-6)
    assert scored[184]["Decision"] == student.NORMAL
    assert math.isclose(scored[277]["NormalIntervention_CV"], 0.337167, abs_tol=1e-6)
    assert scored[277]["Union_Method"] > scored[277]["Maximum_Method"]
    assert math.isclose(scored[316]["UrgentIntervention_CV"], 0.0612, abs_tol=1e-6)
    assert math.isclose(scored[48]["NormalIntervention_CV"], 0.7125, abs_tol=1e-9)
    assert scored[1]["Decision"] == student.URGENT and not scored[1]["has_evidence"]


def test_trace_rounding(spark):
    rows = [_row(1, 17, 6, 2), _row(25, 27, 2, 3), _row(277, 28, 75, 2)]
    chained = score_records(_cohort(spark, rows)).where("record_id = 25")
    trace = {r["Rule"]: r for r in trace_rows(chained, student.default_rules(), ["record_id"]).collect()}
    assert list(trace) == ["R1", "R2", "R3", "R4", "R5", "R6", "R7", "R8"]
    assert trace["R2"]["FV"] == 0.0833 and trace["R2"]["CV"] == 0.075
    assert trace["R5"]["CV"] == 0.0712 and trace["R5"]["Fired"]
    assert not trace["R1"]["Fired"]


def test_statistics_cover_all_rows_before_filtering(spark):
    rows = [_row(1, 17, 6, 2), _row(25, 27, 2, 3), _row(277, 28, 75, 2)]
    df = _cohort(spark, rows)
    whole = score_records(df).where("record_id = 25").first()
    alone = score_records(df.where("record_id = 25")).first()
    assert whole["attendance_norm"] != alone["attendance_norm"]


def test_edge_features(spark):
    # All absences zero: attendance 100. One unparsable grade: median GPA.
    rows = [(1, 1, "A", "t", 0, 0.0, "5", "5", "5"), (2, 2, "A", "t", 9, 0.0, "10", "10", "10"),
            (3, 3, "A", "t", 2, 0.0, "bad", "1", "1")]
    out = {r["record_id"]: r for r in score_records(_cohort(spark, rows)).collect()}
    assert out[1]["Attendance"] == 100.0
    assert out[1]["GPA"] == 1.0 and out[2]["GPA"] == 2.0 and out[3]["GPA"] == 1.5
    assert out[1]["workload_norm"] == 0.0 and out[2]["workload_norm"] == 1.0


def test_wholly_missing_column_is_an_error(spark):
    rows = [(1, 1, "A", "t", None, 1.0, "5", "5", "5")]
    with pytest.raises(ValueError, match="Workload"):
        score_records(_cohort(spark, rows)).collect()


def test_validation_errors(spark):
    with pytest.raises(ValueError, match="empty"):
        validate_intake(spark.createDataFrame([], SCHEMA))
    with pytest.raises(ValueError, match="G3"):
        validate_intake(_cohort(spark, [_row(1, 10, 1, 1)]).drop("G3"))


def test_rules_are_worded_by_their_premises():
    described = {r.rule_id: r.description for r in student.default_rules()}
    assert described["R2"] == "IF GPA is low AND (Attendance is low OR Workload is high) THEN AcademicRiskHigh"
    assert described["R6"] == "IF AcademicRiskModerate AND Workload is high THEN UrgentIntervention"
    assert (fact("a") & (fact("b") | fact("c"))).facts == {"a", "b", "c"}


def test_rule_sensitivity(spark, sf0001):
    rows = advising.rule_sensitivity(spark, sf0001).collect()
    assert {(r.Rule, r.Direction) for r in rows} == {(f"R{i}", d) for i in range(1, 9) for d in ("up", "down")}
    factors = {(r.Rule, r.Direction): r.CF for r in rows}
    assert factors["R1", "up"] == 1.0 and factors["R6", "down"] == 0.8
    for r in rows:
        towards_urgent = (r.Rule in ("R1", "R2", "R5", "R6")) == (r.Direction == "up")
        if r.Rule != "R3":
            assert (r.n_to_normal if towards_urgent else r.n_to_urgent) == 0
    still = advising.rule_sensitivity(spark, sf0001, step=0.0).collect()
    assert all(r.n_to_urgent == r.n_to_normal == 0 for r in still)
