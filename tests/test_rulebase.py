"""Rule bases given as data, and the chains of rules behind a conclusion."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortwise.operators.rulebase import read_rules, rule_rows
from cohortwise.operators.rules import forward_chain, reasons
from cohortwise.plans import advising
from cohortwise.presets import student

FACTS = ["a", "b", "c"]


def row(rule, premise, conclusion, cf=1.0):
    return {"rule": rule, "premise": premise, "conclusion": conclusion, "cf": cf}


def test_rules_survive_the_way_through_data():
    rules = [*student.default_rules(), student.present_but_failing()]
    again = read_rules(rule_rows(rules), student.MEMBERSHIP_COLUMNS)
    assert rule_rows(again) == rule_rows(rules)
    assert [r.premise.facts for r in again] == [r.premise.facts for r in rules]


def test_nested_premises_match_plain_python(spark):
    rows = [
        row("one", '{"and": ["a", {"not": {"or": ["b", "c"]}}]}', "X", 0.9),
        row("two", {"or": [{"not": "a"}, {"and": ["b", "c", "X"]}]}, "Y", 0.5),
        row("three", " b ", "X", 0.3),
        row("four", {"not": {"not": {"and": ["Y"]}}}, "Z"),
    ]
    dice = random.Random(2)
    values = [tuple(dice.choice([0.0, 1.0, dice.random()]) for _ in FACTS) for _ in range(50)]
    frame = spark.createDataFrame(values, "a double, b double, c double")
    for order in (rows, rows[::-1]):
        for got in forward_chain(frame, read_rules(order, FACTS)).collect():
            x = max(0.9 * min(got.a, 1 - max(got.b, got.c)), 0.3 * got.b)
            y = 0.5 * max(1 - got.a, min(got.b, got.c, x))
            assert (got.X, got.Y, got.Z) == pytest.approx((x, y, y), abs=1e-12)


@pytest.mark.parametrize("rows, message", [
    ([row("p", "Y", "X"), row("q", "X", "Y")], "Circular"),
    ([row("p", "X", "X")], "Circular"),
    ([row("p", {"and": ["a", "nothing"]}, "X")], "'p': unknown facts: nothing"),
    ([row("p", "a", "X"), row("P", "b", "X")], "more than once"),
    ([row("p", "a", "B")], "given fact"),
    ([row("p", "a", "X", 1.5)], "not between 0 and 1"),
    ([row("p", "a", "X", None)], "'p'"),
    ([row("p", {"xor": ["a", "b"]}, "X")], "not a premise"),
    ([row("p", {"and": []}, "X")], "not a premise"),
    ([row("p", '{"and": ["a"', "X")], "'p'"),
    ([row("p", None, "X")], "not a premise"),
    ([row("", "a", "X")], "needs a name"),
])
def test_faulty_rule_bases_are_refused(rows, message):
    with pytest.raises(ValueError, match=message):
        read_rules(rows, FACTS)


def test_without_the_ninth_rule_scores_are_the_usual_ones(spark, sf0001):
    table = spark.createDataFrame(rule_rows(random.Random(1).sample(student.default_rules(), 8)))
    custom = {r.record_id: r for r in advising.score_custom_rules(spark, sf0001, table).collect()}
    usual = advising.score_cohort(spark, sf0001).select(*custom[min(custom)].__fields__).collect()
    assert len(usual) == len(custom) and all(custom[r.record_id] == r for r in usual)


def test_an_empty_rule_base_gives_no_evidence(spark, sf0001):
    found = advising.score_custom_rules(spark, sf0001, []).select("has_evidence", "Decision").distinct().collect()
    assert [tuple(r) for r in found] == [(False, student.URGENT)]


def test_reasons_follow_the_largest_value_and_then_the_first_rule(spark):
    rules = read_rules([row("r1", "a", "X", 0.5), row("r2", "b", "X", 0.5), row("r3", "c", "Y"),
                        row("r4", {"or": ["X", "Y"]}, "Z"), row("r5", "c", "Z", 0.9)], FACTS)
    cases = {(0.4, 0.4, 0.0): [("r4", 0.2), ("r1", 0.2)], (0.2, 0.6, 0.1): [("r4", 0.3), ("r2", 0.3)],
             (0.0, 0.0, 0.5): [("r4", 0.5), ("r3", 0.5)], (0.0, 0.0, 0.0): None}
    frame = forward_chain(spark.createDataFrame(list(cases), "a double, b double, c double"), rules)
    for got in frame.withColumn("why", reasons(rules, "Z")).collect():
        why = got.why and [(link.Rule, pytest.approx(link.CV)) for link in got.why]
        assert why == cases[got.a, got.b, got.c]


def test_final_value_of_an_explanation_is_the_maximum(spark, sf0001):
    explained = advising.explain_decisions(spark, sf0001)
    scores = advising.scored(spark, sf0001)
    joined = explained.join(scores.select("record_id", "Maximum_Method", "has_evidence"), "record_id")
    wrong = joined.filter(~F.when(F.col("has_evidence"), F.col("Final_CV") == F.col("Maximum_Method")).otherwise(F.col("Final_CV").isNull()))
    assert joined.count() > 0 and wrong.count() == 0
