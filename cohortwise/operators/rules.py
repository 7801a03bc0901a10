"""Production rules with certainty factors, chained over whole tables.

A premise is an expression over named facts, such as
``fact("gpa_low", "GPA is low") & fact("attendance_low", "Attendance is low")``. Its Spark
column, the facts it reads and its wording all follow from the expression. Facts are columns
of the frame: memberships, or conclusions of other rules. Chaining orders the rules by the
facts they read and evaluates one projection per layer, so scoring a table is a single
narrow stage with no shuffle.

For each rule: FV = premise clipped to [0, 1], CV = FV * CF, fired = CV > 0.
A conclusion is the maximum CV of the rules producing it (0 when none fires).
A rule that reads a conclusion waits for every rule producing it.
"""

from __future__ import annotations

from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.fuzzy import fuzzy_and, fuzzy_not, fuzzy_or
from cohortwise.functions.numeric import clip01, round_half_even

CONNECTIVES = {"AND": fuzzy_and, "OR": fuzzy_or, "NOT": fuzzy_not}


@dataclass(frozen=True)
class Premise:
    """A fact, premises joined by ``&`` (fuzzy AND) or ``|`` (fuzzy OR), or one negated by ``~``."""

    name: str
    parts: tuple[Premise, ...] = ()
    wording: str = ""

    def __and__(self, other: Premise) -> Premise:
        return Premise("AND", (self, other))

    def __or__(self, other: Premise) -> Premise:
        return Premise("OR", (self, other))

    def __invert__(self) -> Premise:
        return Premise("NOT", (self,))

    @property
    def facts(self) -> frozenset[str]:
        return frozenset().union(*(part.facts for part in self.parts)) if self.parts else frozenset({self.name})

    def column(self) -> Column:
        return CONNECTIVES[self.name](*(part.column() for part in self.parts)) if self.parts else F.col(self.name)

    def __str__(self) -> str:
        if not self.parts:
            return self.wording or self.name
        if self.name == "NOT":
            return f"NOT ({self.parts[0]})"
        return f" {self.name} ".join(f"({part})" if part.parts else str(part) for part in self.parts)


def fact(name: str, wording: str = "") -> Premise:
    """The fact in column ``name``, worded as given in explanations."""
    return Premise(name, wording=wording)


@dataclass(frozen=True)
class Rule:
    """IF ``premise`` THEN ``conclusion``, believed to the degree ``cf``."""

    rule_id: str
    premise: Premise
    conclusion: str
    cf: float

    @property
    def description(self) -> str:
        return f"IF {self.premise} THEN {self.conclusion}"


def fv_col(rule: Rule) -> str:
    return f"{rule.rule_id}_FV"


def cv_col(rule: Rule) -> str:
    return f"{rule.rule_id}_CV"


def rule_layers(rules: list[Rule]) -> list[list[Rule]]:
    """Group rules into layers; each layer only reads conclusions of earlier ones.

    Rules keep their declaration order within a layer. A cycle raises
    ``ValueError``.
    """
    producers: dict[str, list[Rule]] = {}
    for r in rules:
        producers.setdefault(r.conclusion, []).append(r)
    graph = TopologicalSorter()
    for r in rules:
        deps = {p.rule_id for d in r.premise.facts for p in producers.get(d, [])}
        graph.add(r.rule_id, *deps)
    try:
        graph.prepare()
    except CycleError as err:
        raise ValueError(f"Circular dependency among rules: {err.args[1]}") from err
    order = {r.rule_id: i for i, r in enumerate(rules)}
    by_id = {r.rule_id: r for r in rules}
    layers = []
    while graph.is_active():
        ready = sorted(graph.get_ready(), key=order.__getitem__)
        layers.append([by_id[i] for i in ready])
        graph.done(*ready)
    return layers


def evaluate_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``<rule>_FV`` and ``<rule>_CV`` for rules reading only present facts.

    A fact that is no column of ``df`` raises ``KeyError``.
    """
    cols = {}
    for r in rules:
        if unknown := r.premise.facts.difference(df.columns):
            raise KeyError(f"{r.rule_id} reads unknown facts: {', '.join(sorted(unknown))}")
        fv = clip01(r.premise.column())
        cols[fv_col(r)] = fv
        cols[cv_col(r)] = fv * F.lit(float(r.cf))
    return df.withColumns(cols)


def forward_chain(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate every rule, layer by layer, and add one column per conclusion.

    Adds ``<rule>_FV``/``<rule>_CV`` for each rule and a column named after each
    conclusion holding the maximum CV of its producers.
    """
    producers: dict[str, list[Rule]] = {}
    for r in rules:
        producers.setdefault(r.conclusion, []).append(r)
    for layer in rule_layers(rules):
        df = evaluate_rules(df, layer)
        finished = {
            c: ps for c, ps in producers.items()
            if all(cv_col(p) in df.columns or p in layer for p in ps)
            and c not in df.columns
        }
        conclusions = {}
        for name, ps in finished.items():
            cvs = [F.col(cv_col(p)) for p in ps]
            conclusions[name] = cvs[0] if len(cvs) == 1 else F.greatest(*cvs)
        if conclusions:
            df = df.withColumns(conclusions)
    return df


def trace_struct(rule: Rule, read: frozenset[str], places: int = 4) -> Column:
    """One explanation record for a rule: rounded FV/CV, CF and whether it fired.

    Its conclusion is intermediate if it is among the facts that rules ``read``.
    """
    fv, cv = F.col(fv_col(rule)), F.col(cv_col(rule))
    return F.struct(
        F.lit(rule.rule_id).alias("Rule"),
        F.lit(rule.description).alias("Description"),
        round_half_even(fv, places).alias("FV"),
        F.lit(float(rule.cf)).alias("CF"),
        round_half_even(cv, places).alias("CV"),
        (cv > 0).alias("Fired"),
        F.lit(rule.conclusion).alias("Conclusion"),
        F.lit("intermediate" if rule.conclusion in read else "final").alias("Conclusion_Type"),
    )


def trace_rows(chained: DataFrame, rules: list[Rule], keys: list[str]) -> DataFrame:
    """Expand a chained frame into one trace row per (key, rule).

    Rows come out in layer order, then declaration order, which is the order a
    reader follows the inference.
    """
    ordered = [r for layer in rule_layers(rules) for r in layer]
    read = frozenset().union(*(r.premise.facts for r in rules))
    return chained.select(*keys, F.inline(F.array(*[trace_struct(r, read) for r in ordered])))


def reasons(rules: list[Rule], conclusion: str) -> Column:
    """The rules that settled ``conclusion``, from the one that drew it back to the facts.

    An array of ``Rule`` and ``CV``. Of the rules drawing a conclusion the one with the
    largest CV settled it, the first declared if several have it. If that rule reads
    conclusions itself, the chain goes on with the largest of them. Null where no rule fired.
    """
    place = {rule.rule_id: i for i, rule in enumerate(rules)}

    def settled(name: str) -> Column:
        found = []
        for rule in (r for r in rules if r.conclusion == name):
            links = F.array(F.struct(F.lit(rule.rule_id).alias("Rule"), F.col(cv_col(rule)).alias("CV")))
            if read := sorted(rule.premise.facts & {r.conclusion for r in rules}):
                links = F.concat(links, _largest([settled(c) for c in read])["links"])
            found.append(F.struct(F.col(cv_col(rule)).alias("CV"), F.lit(-place[rule.rule_id]).alias("place"), links.alias("links")))
        return _largest(found)

    rule_layers(rules)
    best = settled(conclusion)
    return F.when(best["CV"] > 0, best["links"])


def _largest(values: list[Column]) -> Column:
    return values[0] if len(values) == 1 else F.greatest(*values)


def union_method(*values) -> Column:
    """Probabilistic sum folded from 0: r = r + v - r * v."""
    acc: Column = F.lit(0.0)
    for v in values:
        v = F.col(v) if isinstance(v, str) else v
        acc = acc + v - acc * v
    return acc


def maximum_method(*values) -> Column:
    cols = [F.col(v) if isinstance(v, str) else v for v in values]
    return cols[0] if len(cols) == 1 else F.greatest(*cols)
