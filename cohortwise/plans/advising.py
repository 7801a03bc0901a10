"""Advising jobs: score the intake and explain every score.

Each public function takes a session and the folder holding the intake tables
and returns a DataFrame. Statistics always cover all distinct records, so a
filter applied afterwards never changes a score.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.functions import fuzzy
from cohortwise.functions.numeric import coerce_numeric as coerce_expr
from cohortwise.functions.numeric import null_non_finite as non_finite_expr
from cohortwise.operators import features as feat
from cohortwise.operators import reshape, rulebase, scoring
from cohortwise.operators import rules as chaining
from cohortwise.operators.identity import number_rows
from cohortwise.operators.rules import cv_col, fv_col, rule_layers, trace_rows
from cohortwise.operators.scoring import (FINAL_METRICS, SCORE_COLUMNS, explained_columns,
                                          score_features, score_records)
from cohortwise.presets import student
from cohortwise.session import stable
from cohortwise.sources.intake import distinct_records, read_intake, read_table, validate_intake
from cohortwise.sources.tables import output_root, publish


def cohort(spark: SparkSession, root: str) -> DataFrame:
    """Distinct intake records (exact re-deliveries collapsed)."""
    return distinct_records(read_intake(spark, root))


def scored(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record scored, statistics over the whole intake."""
    intake = read_intake(spark, root)
    return score_records(distinct_records(intake), intake=intake)


def rule_sensitivity(spark: SparkSession, root: str, step: float = 0.1) -> DataFrame:
    """How many decisions flip when one rule's certainty factor moves a step up or down.

    One row per rule and direction, those without flips included. Moved factors
    stay within [0, 1]; everything else is as in the scoring of all records.
    """
    rules = student.default_rules()
    urgent, normal = (F.col(c) for c in student.FINAL_CONCLUSIONS)
    rows = scored(spark, root).select(*student.MEMBERSHIP_COLUMNS, (urgent >= normal).alias("was_urgent"))
    variants, counts = [], []
    for i, rule in enumerate(rules):
        for direction, move in (("up", step), ("down", -step)):
            moved = replace(rule, cf=round(min(1.0, max(0.0, rule.cf + move)), 12))
            now_urgent = f"urgent {len(variants)}"
            chained = chaining.forward_chain(rows, [*rules[:i], moved, *rules[i + 1:]])
            rows = chained.withColumn(now_urgent, urgent >= normal).select(*rows.columns, now_urgent)
            variants.append((moved, direction))
            counts += [F.count_if(~F.col("was_urgent") & F.col(now_urgent)), F.count_if(F.col("was_urgent") & ~F.col(now_urgent))]
    # All variants are counted in one pass over the records.
    found = rows.agg(*[count.alias(f"n{i}") for i, count in enumerate(counts)]).first()
    return spark.createDataFrame(
        [(rule.rule_id, direction, rule.cf, found[2 * i], found[2 * i + 1]) for i, (rule, direction) in enumerate(variants)],
        "Rule string, Direction string, CF double, n_to_urgent bigint, n_to_normal bigint")


def score_custom_rules(spark: SparkSession, root: str, rules: DataFrame | list[dict] | None = None) -> DataFrame:
    """Score all records with a rule base given as data (see ``operators.rulebase``).

    ``rules`` is a table or a list of rows. By default the eight rules and a ninth,
    ``student.present_but_failing``. A conclusion that no rule draws is 0.
    """
    if rules is None:
        rules = rulebase.rule_rows([*student.default_rules(), student.present_but_failing()])
    facts = scoring.domain_features(cohort(spark, root), intake=read_intake(spark, root))[0]
    facts = scoring.fuzzify(facts).select("record_id", *student.MEMBERSHIP_COLUMNS)
    chained = chaining.forward_chain(facts, rulebase.read_rules(rules, student.MEMBERSHIP_COLUMNS))
    wanted = [*student.RISK_CONCLUSIONS, *student.FINAL_CONCLUSIONS]
    chained = chained.withColumns({c: F.lit(0.0) for c in wanted if c not in chained.columns})
    return scoring.final_decision(scoring.final_aggregation(chained)).select(
        "record_id", *student.RISK_CONCLUSIONS, "UrgentIntervention_CV", "NormalIntervention_CV", "Decision", "has_evidence")


def explain_decisions(spark: SparkSession, root: str) -> DataFrame:
    """For every record, the rule that settled its decision and the rule that judged the risk behind it.

    All four columns are null where no rule fired: such a record is urgent only for
    lack of evidence.
    """
    rules = student.default_rules()
    urgent, normal = (chaining.reasons(rules, c) for c in student.FINAL_CONCLUSIONS)
    chain = scored(spark, root).select("record_id", "Decision", F.when(
        F.col("Decision") == student.URGENT, urgent).otherwise(normal).alias("chain"))
    links = [F.get("chain", F.lit(i)) for i in (0, 1)]
    return chain.select("record_id", "Decision",
                        links[0]["Rule"].alias("Final_Rule"), links[0]["CV"].alias("Final_CV"),
                        links[1]["Rule"].alias("Risk_Rule"), links[1]["CV"].alias("Risk_CV"))


# --- cleaning and domain features -------------------------------------------

def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Grade text parsed to finite numbers; anything else becomes null."""
    return cohort(spark, root).select(
        "record_id", *[coerce_expr(g).alias(f"{g}_num") for g in ("G1", "G2", "G3")])


def null_non_finite(spark: SparkSession, root: str) -> DataFrame:
    """Absences with NaN and infinities turned into null."""
    return cohort(spark, root).select("record_id", non_finite_expr("absences").alias("absences"))


def derive_gpa(spark: SparkSession, root: str) -> DataFrame:
    """GPA on a 0-4 scale from the three parsed grades, before filling."""
    return feat.raw_domain(cohort(spark, root)).select("record_id", "GPA")


def derive_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attendance percentage scaled by the intake-wide largest absences."""
    raw = feat.raw_domain(cohort(spark, root))
    m = feat.fit_max_absences(feat.raw_domain(read_intake(spark, root)))
    return raw.select("record_id", feat.attendance_expr("absences_clean", m).alias("Attendance"))


def derive_workload(spark: SparkSession, root: str) -> DataFrame:
    """Study-time band as the workload, before filling."""
    return feat.raw_domain(cohort(spark, root)).select("record_id", "Workload")


def fill_median(spark: SparkSession, root: str) -> DataFrame:
    """The exact medians used to fill GPA, attendance and workload gaps."""
    stats = feat.fit_domain_stats(feat.raw_domain(cohort(spark, root)), read_intake(spark, root))
    return spark.createDataFrame(
        [(stats.gpa_median, stats.attendance_median, stats.workload_median)],
        "GPA_median double, Attendance_median double, Workload_median double")


def approx_median_fill(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Fill values from approximate medians: one pass, bounded memory.

    ``percentile_approx`` returns an actual column value whose rank error is
    at most n / accuracy, so the default keeps it within 0.01% of n.
    """
    raw = feat.raw_domain(cohort(spark, root))
    m = feat.fit_max_absences(feat.raw_domain(read_intake(spark, root)))
    row = raw.agg(
        F.percentile_approx("GPA", 0.5, accuracy).alias("GPA_fill"),
        F.percentile_approx(feat.attendance_expr("absences_clean", m), 0.5, accuracy)
        .alias("Attendance_fill"),
        F.percentile_approx("Workload", 0.5, accuracy).alias("Workload_fill"),
    )
    first = row.first()
    empty = [c for c in row.columns if first[c] is None]
    if empty:
        raise ValueError("No non-null values to take a median of in: " + ", ".join(empty))
    return row


def build_domain_features(spark: SparkSession, root: str) -> DataFrame:
    """Complete GPA, attendance and workload with median-filled gaps."""
    return scored(spark, root).select("record_id", "student_id", "GPA", "Attendance", "Workload")


def normalize_features(spark: SparkSession, root: str) -> DataFrame:
    """Domain features and their unit-interval versions."""
    return scored(spark, root).select("record_id", "GPA", "Attendance", "Workload",
                                      "gpa_norm", "attendance_norm", "workload_norm")


def validate_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Fail on an empty intake or missing required columns; else report its size."""
    df = validate_intake(read_intake(spark, root))
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.lit("ok").alias("status"))


def row_identity(spark: SparkSession, root: str) -> DataFrame:
    """Student numbers 1..n by submission time, then record id."""
    base = cohort(spark, root).select("record_id", "student_id", "submitted_at")
    return number_rows(base, ["submitted_at", "record_id"], "student_number").select(
        "record_id", "student_id", "student_number")


def select_students(spark: SparkSession, root: str, student_ids: DataFrame | list | None = None
                    ) -> DataFrame:
    """Normalised scoring inputs of chosen students, with whole-intake statistics.

    ``student_ids`` is a list or a one-column DataFrame of ids. By default the
    selection is every student whose id is divisible by 7, taken from the
    intake itself. The selection is a left-semi join after scoring, so the
    statistics are never restricted to the chosen rows.
    """
    rows = scored(spark, root)
    if student_ids is None:
        ids = rows.select("student_id").where(F.col("student_id") % 7 == 0).distinct()
    elif isinstance(student_ids, DataFrame):
        ids = student_ids.toDF("student_id")
    else:
        ids = spark.createDataFrame([(int(i),) for i in student_ids], "student_id long")
    chosen = rows.join(ids, "student_id", "left_semi")
    return chosen.select("record_id", "student_id", F.col("gpa_norm").alias("GPA_Fuzzy"),
                         F.col("attendance_norm").alias("Attendance_Fuzzy"),
                         F.col("workload_norm").alias("Workload_Fuzzy"))


# --- fuzzy layer ---------------------------------------------------------------

def _memberships(spark, root, names):
    return scored(spark, root).select("record_id", *names)


def fuzzy_left_shoulder(spark: SparkSession, root: str) -> DataFrame:
    return _memberships(spark, root, ["gpa_low", "attendance_low", "workload_low"])


def fuzzy_triangular(spark: SparkSession, root: str) -> DataFrame:
    return _memberships(spark, root, ["gpa_medium", "attendance_medium", "workload_medium"])


def fuzzy_right_shoulder(spark: SparkSession, root: str) -> DataFrame:
    return _memberships(spark, root, ["gpa_high", "attendance_high", "workload_high"])


def fuzzify(spark: SparkSession, root: str) -> DataFrame:
    """All nine membership degrees of every record."""
    return scored(spark, root).select("record_id", "student_id", *student.MEMBERSHIP_COLUMNS)


def fuzzy_and(spark: SparkSession, root: str) -> DataFrame:
    s = scored(spark, root)
    return s.select("record_id",
                    fuzzy.fuzzy_and("gpa_low", "attendance_low").alias("low_gpa_and_attendance"),
                    fuzzy.fuzzy_and("gpa_high", "attendance_high", "workload_high").alias("all_high"))


def fuzzy_or(spark: SparkSession, root: str) -> DataFrame:
    s = scored(spark, root)
    return s.select("record_id",
                    fuzzy.fuzzy_or("attendance_low", "workload_high")
                    .alias("low_attendance_or_high_workload"),
                    fuzzy.fuzzy_or("gpa_low", "attendance_low", "workload_low").alias("any_low"))


def fuzzy_not(spark: SparkSession, root: str) -> DataFrame:
    s = scored(spark, root)
    return s.select("record_id", fuzzy.fuzzy_not("gpa_low").alias("not_gpa_low"),
                    fuzzy.fuzzy_not("attendance_low").alias("not_attendance_low"),
                    fuzzy.fuzzy_not("workload_high").alias("not_workload_high"))


# --- rules ---------------------------------------------------------------------

def rule_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """FV and CV of the four first-layer risk rules."""
    first = rule_layers(student.default_rules())[0]
    cols = [c for r in first for c in (fv_col(r), cv_col(r))]
    return scored(spark, root).select("record_id", *cols)


def forward_chain(spark: SparkSession, root: str) -> DataFrame:
    """Risk-level and intervention conclusions of the chained rules."""
    return scored(spark, root).select("record_id", *student.RISK_CONCLUSIONS,
                                      *student.FINAL_CONCLUSIONS)


def rule_trace(spark: SparkSession, root: str) -> DataFrame:
    """One explanation row per record and rule, fired or not."""
    return trace_rows(scored(spark, root), student.default_rules(), ["record_id"])


def aggregate_maximum(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).select("record_id", "Maximum_Method")


def aggregate_union(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).select("record_id", "Union_Method")


def final_aggregation(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).select("record_id", *FINAL_METRICS)


def final_decision(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).select("record_id", "Decision", "has_evidence")


def score_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: every distinct record scored in one pass."""
    return scored(spark, root).select("record_id", "student_id", "school", "term", *SCORE_COLUMNS)


# --- long forms ----------------------------------------------------------------

def oav_triples(spark: SparkSession, root: str) -> DataFrame:
    return reshape.oav_triples(scored(spark, root))


def concept_facts(spark: SparkSession, root: str) -> DataFrame:
    return reshape.concept_facts(scored(spark, root))


def memberships_long(spark: SparkSession, root: str) -> DataFrame:
    return reshape.memberships_long(scored(spark, root))


def aggregation_long(spark: SparkSession, root: str) -> DataFrame:
    return reshape.aggregation_long(scored(spark, root))


# --- audits and reports --------------------------------------------------------

def rule_fire_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each rule fires and how strongly, on unrounded values."""
    rules = [r for layer in rule_layers(student.default_rules()) for r in layer]
    s = scored(spark, root)
    per_rule = s.select(F.inline(F.array(*[
        F.struct(F.lit(r.rule_id).alias("Rule"), F.col(cv_col(r)).alias("cv")) for r in rules])))
    return per_rule.groupBy("Rule").agg(
        F.count(F.when(F.col("cv") > 0, True)).cast("long").alias("n_fired"),
        F.avg("cv").alias("mean_cv"), F.max("cv").alias("max_cv"))


def decision_counts(spark: SparkSession, root: str) -> DataFrame:
    """Urgent, urgent-without-evidence and normal counts per term."""
    s = scored(spark, root)
    urgent = F.col("Decision") == student.URGENT
    return s.groupBy("term").agg(
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.count(F.when(urgent, True)).cast("long").alias("n_urgent"),
        F.count(F.when(urgent & ~F.col("has_evidence"), True)).cast("long")
        .alias("n_urgent_no_evidence"),
        F.count(F.when(~urgent, True)).cast("long").alias("n_normal"))


def tidy_school(c="school"):
    """School codes compare trimmed and upper-cased."""
    return F.upper(F.trim(F.col(c)))


def top_urgent_per_school(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` most urgent records of each school, for advisers' worklists.

    Ranking is a window per school. To keep one very large school from
    landing whole on one task, each school is first cut to its local top
    ``top`` inside random-free hash buckets of record ids (an exact pre-filter:
    a global top-k row is in the top-k of its bucket), then ranked.
    """
    s = scored(spark, root).where(F.col("school").isNotNull()).select(
        tidy_school().alias("school"), "record_id", "student_id", "UrgentIntervention_CV")
    order = [F.col("UrgentIntervention_CV").desc(), F.col("record_id").asc()]
    buckets = 64
    bucketed = s.withColumn("__b", F.pmod(F.xxhash64("record_id"), F.lit(buckets)))
    local = bucketed.withColumn(
        "__r", F.row_number().over(Window.partitionBy("school", "__b").orderBy(*order)))
    pre = local.where(F.col("__r") <= top).drop("__r", "__b")
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy("school").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "school", F.col("rank").cast("int"), "record_id", "student_id", "UrgentIntervention_CV")


def district_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Urgent-with-evidence share per district via the school register.

    Records are first reduced to per-school partial counts, so only one row
    per school meets the register; unmatched and null schools fall into the
    null district.
    """
    s = scored(spark, root)
    urgent_ev = (F.col("Decision") == student.URGENT) & F.col("has_evidence")
    per_school = s.groupBy(tidy_school().alias("school")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(urgent_ev, True)).alias("u"),
        F.sum("UrgentIntervention_CV").alias("cv_sum"))
    schools = read_table(spark, root, "schools").select(
        tidy_school().alias("school"), "district")
    joined = per_school.join(schools, "school", "left")
    return joined.groupBy("district").agg(
        F.sum("n").cast("long").alias("n_records"),
        F.sum("u").cast("long").alias("n_urgent_with_evidence"),
        (F.sum("cv_sum") / F.sum("n")).alias("mean_urgent_cv"))


def score_each_school_term(spark: SparkSession, root: str) -> DataFrame:
    """Each (school, term) intake scored as its own cohort, all in one job."""
    intake = read_intake(spark, root)
    base = distinct_records(intake).withColumn("school", tidy_school())
    raw = feat.raw_domain(base)
    fallback = feat.fit_domain_stats(raw, intake)
    filled = feat.apply_grouped_domain_stats(raw, ["school", "term"], fallback)
    out = score_features(feat.normalize(filled))
    return out.select("record_id", "school", "term", "UrgentIntervention_CV",
                      "NormalIntervention_CV", "Decision", "has_evidence")


# --- end-to-end advising jobs --------------------------------------------------

def advise_all_students(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate, score every record and publish all advising result tables.

    Publishes: scored records, per-rule trace, memberships and final metrics in
    long form, object-attribute-value triples and the concept tree. The scored
    rows are materialised once and every table is written from them.
    """
    out = output_root(spark, out_dir)
    intake = validate_intake(read_intake(spark, root))
    rows = stable(score_records(distinct_records(intake), intake=intake).select(
        "record_id", "student_id", "school", "term", *explained_columns()))
    result = rows.select("record_id", "student_id", "school", "term", "GPA", "Attendance",
                         "Workload", *FINAL_METRICS, "Decision", "has_evidence")
    publish(result, out, "scored_records")
    publish(trace_rows(rows, student.default_rules(), ["record_id"]), out, "rule_trace")
    publish(reshape.memberships_long(rows), out, "memberships")
    publish(reshape.aggregation_long(rows), out, "final_aggregation")
    publish(reshape.oav_triples(rows), out, "oav_triples")
    publish(reshape.concept_tree(spark), out, "concept_tree")
    return result


def advise_one_student(spark: SparkSession, root: str, student_number: int = 25,
                       out_dir: str | None = None) -> DataFrame:
    """The advising report of one student number, with intake-wide statistics.

    Returns the eight trace rows of that record with its decision, and
    publishes its normalised inputs, memberships, final metrics and trace.
    """
    out = output_root(spark, out_dir)
    intake = validate_intake(read_intake(spark, root))
    records = distinct_records(intake)
    numbered = number_rows(records.select("record_id", "submitted_at"),
                           ["submitted_at", "record_id"], "student_number")
    n = records.count()
    if not 1 <= student_number <= n:
        raise ValueError(f"Student number must be between 1 and {n}, got {student_number}")
    chosen_id = numbered.where(F.col("student_number") == student_number).select("record_id")
    rows = score_records(records, intake=intake).join(chosen_id, "record_id", "left_semi")

    rows = stable(rows)
    selected = rows.select(F.lit(student_number).cast("long").alias("Student_Number"),
                           "record_id", F.col("gpa_norm").alias("GPA_Fuzzy"),
                           F.col("attendance_norm").alias("Attendance_Fuzzy"),
                           F.col("workload_norm").alias("Workload_Fuzzy"))
    trace = trace_rows(rows, student.default_rules(), ["record_id", "Decision"])
    publish(selected, out, "selected_student")
    publish(reshape.memberships_long(rows), out, "memberships")
    publish(reshape.aggregation_long(rows), out, "final_aggregation")
    publish(trace.drop("Decision"), out, "rule_trace")
    return trace.select("record_id", "Rule", "Description", "FV", "CF", "CV", "Fired",
                        "Conclusion", "Conclusion_Type", "Decision")
