"""Rule bases as data: rules that users keep in a table or file instead of in code.

A rule is a row with ``rule`` (its name), ``premise``, ``conclusion`` and ``cf`` (its certainty
factor, 0 to 1). A premise is nested data, or the same as JSON text: the name of a
fact, ``{"and": [...]}`` or ``{"or": [...]}`` over premises, or ``{"not": premise}``. So rules can
be read with any Spark reader:

    rule,premise,conclusion,cf
    R9,"{""and"": [""gpa_low"", {""not"": ""attendance_low""}]}",AcademicRiskModerate,0.8

Facts are the memberships of a record and the conclusions of other rules. A rule base is
checked as a whole before anything is scored, and an error names the rule.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from cohortwise.operators.rules import Premise, Rule, fact, rule_layers

COLUMNS = ("rule", "premise", "conclusion", "cf")


def read_premise(data: object) -> Premise:
    """The premise that nested data describe."""
    if isinstance(data, str) and data.strip():
        return fact(data.strip())
    if isinstance(data, dict) and len(data) == 1:
        (connective, inner), = data.items()
        if connective == "not":
            return ~read_premise(inner)
        if connective in ("and", "or") and isinstance(inner, (list, tuple)) and inner:
            parts = tuple(map(read_premise, inner))
            return parts[0] if len(parts) == 1 else Premise(connective.upper(), parts)
    raise ValueError(f"not a premise: {data!r}")


def premise_data(premise: Premise) -> object:
    """The nested data that ``read_premise`` reads back as ``premise``."""
    if not premise.parts:
        return premise.name
    parts = [premise_data(part) for part in premise.parts]
    return {premise.name.lower(): parts[0] if premise.name == "NOT" else parts}


def rule_rows(rules: Iterable[Rule]) -> list[dict]:
    """Rules as rows, with premises as JSON text; a start for a rule base of one's own."""
    return [{"rule": r.rule_id, "premise": json.dumps(premise_data(r.premise)), "conclusion": r.conclusion, "cf": r.cf}
            for r in rules]


def _read_rule(row: dict) -> Rule:
    name = row.get("rule")
    try:
        if not isinstance(name, str) or not name or not isinstance(row.get("conclusion"), str) or not row["conclusion"]:
            raise ValueError("a rule needs a name and a conclusion")
        premise = row.get("premise")
        if isinstance(premise, str) and premise.lstrip()[:1] in ("{", '"', "["):
            premise = json.loads(premise)
        factor = float(row["cf"])
        if not 0 <= factor <= 1:
            raise ValueError(f"the certainty factor {factor} is not between 0 and 1")
        return Rule(name, read_premise(premise), row["conclusion"], factor)
    except (KeyError, TypeError, ValueError) as error:
        raise ValueError(f"Rule {name!r}: {error}") from error


def read_rules(rows: DataFrame | Iterable[dict], facts: Iterable[str]) -> list[Rule]:
    """The rules in ``rows``, a table or dictionaries, checked against the known ``facts``.

    Errors: malformed rows, a name used twice (in any case), a conclusion that is also
    a given fact, a premise naming an unknown fact, and rules that depend on each other
    in a circle. An empty rule base is allowed; nothing follows from it.
    """
    if isinstance(rows, DataFrame):
        rows = [row.asDict(recursive=True) for row in rows.select(*COLUMNS).collect()]
    rules, facts = [_read_rule(row) for row in rows], set(facts)
    names = Counter(rule.rule_id.lower() for rule in rules)
    concluded = {rule.conclusion for rule in rules}
    for rule in rules:
        if names[rule.rule_id.lower()] > 1:
            raise ValueError(f"Rule {rule.rule_id!r}: the name is used more than once")
        if rule.conclusion.lower() in {name.lower() for name in facts}:
            raise ValueError(f"Rule {rule.rule_id!r}: {rule.conclusion} is a given fact and can't be concluded")
        if unknown := rule.premise.facts - facts - concluded:
            raise ValueError(f"Rule {rule.rule_id!r}: unknown facts: {', '.join(sorted(unknown))}")
    rule_layers(rules)
    return rules
