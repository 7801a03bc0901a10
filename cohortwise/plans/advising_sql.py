"""Plain-SQL statements of the advising results, for checking the Spark jobs.

Each constant is a self-contained DuckDB query over the tables registered as
views under their own names (``student_records``, ``schools``). They state
what the advising queries return, row by row, in the simplest SQL form; tests
compare the Spark output with them.
"""

# Decimal text: optional sign, ASCII digits, optional fraction and exponent.
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _parse(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    v = f"CASE WHEN regexp_full_match({t}, {_NUMBER}) THEN TRY_CAST({t} AS DOUBLE) END"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


DISTINCT_RECORDS = (
    "SELECT * FROM student_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1"
)

# Distinct records with parsed grades, raw domain values, fills and normalised inputs.
DOMAIN_CTES = f"""
d AS ({DISTINCT_RECORDS}),
p AS (SELECT *, {_parse('G1')} AS g1n, {_parse('G2')} AS g2n, {_parse('G3')} AS g3n,
             CASE WHEN isfinite(absences) THEN absences END AS abs_c
      FROM d),
b AS (SELECT *, (g1n + g2n + g3n) / 3.0::DOUBLE / 5.0::DOUBLE AS gpa_raw,
             CAST(studytime AS DOUBLE) AS wl_raw FROM p),
mx AS (SELECT greatest(coalesce(max(abs_c), 1.0::DOUBLE), 1.0::DOUBLE) AS m FROM b),
a AS (SELECT b.*, 100.0::DOUBLE - abs_c / mx.m * 60.0::DOUBLE AS att_raw FROM b, mx),
md AS (SELECT median(gpa_raw) AS gm, median(att_raw) AS am, median(wl_raw) AS wm FROM a),
f AS (SELECT a.*, coalesce(gpa_raw, gm) AS GPA, coalesce(att_raw, am) AS Attendance,
             coalesce(wl_raw, wm) AS Workload FROM a, md),
n AS (SELECT *,
        CASE WHEN GPA / 4.0::DOUBLE < 0 THEN 0.0::DOUBLE WHEN GPA / 4.0::DOUBLE > 1 THEN 1.0::DOUBLE
             ELSE GPA / 4.0::DOUBLE END AS gpa_norm,
        CASE WHEN Attendance / 100.0::DOUBLE < 0 THEN 0.0::DOUBLE
             WHEN Attendance / 100.0::DOUBLE > 1 THEN 1.0::DOUBLE
             ELSE Attendance / 100.0::DOUBLE END AS attendance_norm,
        CASE WHEN (Workload - 1.0::DOUBLE) / 3.0::DOUBLE < 0 THEN 0.0::DOUBLE
             WHEN (Workload - 1.0::DOUBLE) / 3.0::DOUBLE > 1 THEN 1.0::DOUBLE
             ELSE (Workload - 1.0::DOUBLE) / 3.0::DOUBLE END AS workload_norm
      FROM f)
"""


def _left(x, a, b):
    return (f"CASE WHEN {x} <= {a}::DOUBLE THEN 1.0::DOUBLE WHEN {x} >= {b}::DOUBLE THEN 0.0::DOUBLE "
            f"ELSE ({b}::DOUBLE - {x}) / ({b}::DOUBLE - {a}::DOUBLE) END")


def _tri(x, a, b, c):
    return (f"CASE WHEN {x} <= {a}::DOUBLE OR {x} >= {c}::DOUBLE THEN 0.0::DOUBLE "
            f"WHEN {x} = {b}::DOUBLE THEN 1.0::DOUBLE "
            f"WHEN {x} < {b}::DOUBLE THEN ({x} - {a}::DOUBLE) / ({b}::DOUBLE - {a}::DOUBLE) "
            f"ELSE ({c}::DOUBLE - {x}) / ({c}::DOUBLE - {b}::DOUBLE) END")


def _right(x, a, b):
    return (f"CASE WHEN {x} <= {a}::DOUBLE THEN 0.0::DOUBLE WHEN {x} >= {b}::DOUBLE THEN 1.0::DOUBLE "
            f"ELSE ({x} - {a}::DOUBLE) / ({b}::DOUBLE - {a}::DOUBLE) END")


def _clip(x):
    return f"(CASE WHEN ({x}) < 0 THEN 0.0::DOUBLE WHEN ({x}) > 1 THEN 1.0::DOUBLE ELSE ({x}) END)"


SCORING_CTES = DOMAIN_CTES + f""",
m AS (SELECT *,
        {_left('gpa_norm', 0.25, 0.50)} AS gpa_low,
        {_tri('gpa_norm', 0.35, 0.60, 0.80)} AS gpa_medium,
        {_right('gpa_norm', 0.65, 0.85)} AS gpa_high,
        {_left('attendance_norm', 0.45, 0.70)} AS attendance_low,
        {_tri('attendance_norm', 0.55, 0.75, 0.90)} AS attendance_medium,
        {_right('attendance_norm', 0.80, 0.95)} AS attendance_high,
        {_left('workload_norm', 0.25, 0.50)} AS workload_low,
        {_tri('workload_norm', 0.35, 0.60, 0.80)} AS workload_medium,
        {_right('workload_norm', 0.65, 0.85)} AS workload_high
      FROM n),
r1 AS (SELECT *,
        {_clip('least(gpa_low, attendance_low)')} AS R1_FV,
        {_clip('least(gpa_low, greatest(attendance_low, workload_high))')} AS R2_FV,
        {_clip('least(gpa_medium, attendance_low)')} AS R3_FV,
        {_clip('least(gpa_high, attendance_high)')} AS R4_FV
      FROM m),
r1c AS (SELECT *, R1_FV * 0.95::DOUBLE AS R1_CV, R2_FV * 0.90::DOUBLE AS R2_CV,
              R3_FV * 0.85::DOUBLE AS R3_CV, R4_FV * 0.95::DOUBLE AS R4_CV FROM r1),
c1 AS (SELECT *, greatest(R1_CV, R2_CV) AS AcademicRiskHigh, R3_CV AS AcademicRiskModerate,
              R4_CV AS AcademicRiskLow FROM r1c),
r2 AS (SELECT *, {_clip('AcademicRiskHigh')} AS R5_FV,
              {_clip('least(AcademicRiskModerate, workload_high)')} AS R6_FV,
              {_clip('AcademicRiskModerate')} AS R7_FV, {_clip('AcademicRiskLow')} AS R8_FV FROM c1),
r2c AS (SELECT *, R5_FV * 0.95::DOUBLE AS R5_CV, R6_FV * 0.90::DOUBLE AS R6_CV,
              R7_FV * 0.85::DOUBLE AS R7_CV, R8_FV * 0.75::DOUBLE AS R8_CV FROM r2),
s AS (SELECT *, greatest(R5_CV, R6_CV) AS UrgentIntervention_CV,
             greatest(R7_CV, R8_CV) AS NormalIntervention_CV FROM r2c),
sc AS (SELECT *, greatest(UrgentIntervention_CV, NormalIntervention_CV) AS Maximum_Method,
              (0.0::DOUBLE + UrgentIntervention_CV - 0.0::DOUBLE * UrgentIntervention_CV)
              + NormalIntervention_CV
              - (0.0::DOUBLE + UrgentIntervention_CV - 0.0::DOUBLE * UrgentIntervention_CV)
                * NormalIntervention_CV AS Union_Method,
              CASE WHEN UrgentIntervention_CV >= NormalIntervention_CV
                   THEN 'Urgent academic intervention' ELSE 'Normal academic monitoring' END AS Decision,
              (UrgentIntervention_CV > 0 OR NormalIntervention_CV > 0) AS has_evidence
       FROM s)
"""

SCORE_COHORT_SQL = "WITH " + SCORING_CTES + """
SELECT record_id, student_id, school, term, GPA, Attendance, Workload,
       gpa_norm, attendance_norm, workload_norm,
       gpa_low, gpa_medium, gpa_high, attendance_low, attendance_medium, attendance_high,
       workload_low, workload_medium, workload_high,
       AcademicRiskHigh, AcademicRiskModerate, AcademicRiskLow,
       UrgentIntervention_CV, NormalIntervention_CV, Maximum_Method, Union_Method,
       Decision, has_evidence
FROM sc
"""


def scoring_over(source_sql: str) -> str:
    """The scoring CTEs over any SELECT producing intake-like rows."""
    return SCORING_CTES.replace(f"d AS ({DISTINCT_RECORDS})", f"d AS ({source_sql})", 1)


def _from_scored(select: str) -> str:
    return "WITH " + SCORING_CTES + "\nSELECT " + select + " FROM sc"


COERCE_NUMERIC_SQL = _from_scored("record_id, g1n AS G1_num, g2n AS G2_num, g3n AS G3_num")
NULL_NON_FINITE_SQL = _from_scored("record_id, abs_c AS absences")
DERIVE_GPA_SQL = _from_scored("record_id, gpa_raw AS GPA")
DERIVE_ATTENDANCE_SQL = _from_scored("record_id, att_raw AS Attendance")
DERIVE_WORKLOAD_SQL = _from_scored("record_id, wl_raw AS Workload")
FILL_MEDIAN_SQL = ("WITH " + DOMAIN_CTES +
                   "\nSELECT gm AS GPA_median, am AS Attendance_median, wm AS Workload_median FROM md")
BUILD_DOMAIN_FEATURES_SQL = _from_scored("record_id, student_id, GPA, Attendance, Workload")
NORMALIZE_FEATURES_SQL = _from_scored(
    "record_id, GPA, Attendance, Workload, gpa_norm, attendance_norm, workload_norm")
FUZZY_LEFT_SHOULDER_SQL = _from_scored("record_id, gpa_low, attendance_low, workload_low")
FUZZY_TRIANGULAR_SQL = _from_scored("record_id, gpa_medium, attendance_medium, workload_medium")
FUZZY_RIGHT_SHOULDER_SQL = _from_scored("record_id, gpa_high, attendance_high, workload_high")
FUZZIFY_SQL = _from_scored(
    "record_id, student_id, gpa_low, gpa_medium, gpa_high, attendance_low, attendance_medium, "
    "attendance_high, workload_low, workload_medium, workload_high")
FUZZY_AND_SQL = _from_scored(
    "record_id, least(gpa_low, attendance_low) AS low_gpa_and_attendance, "
    "least(gpa_high, attendance_high, workload_high) AS all_high")
FUZZY_OR_SQL = _from_scored(
    "record_id, greatest(attendance_low, workload_high) AS low_attendance_or_high_workload, "
    "greatest(gpa_low, attendance_low, workload_low) AS any_low")
FUZZY_NOT_SQL = _from_scored(
    "record_id, 1.0::DOUBLE - gpa_low AS not_gpa_low, 1.0::DOUBLE - attendance_low AS not_attendance_low, "
    "1.0::DOUBLE - workload_high AS not_workload_high")
RULE_EVALUATE_SQL = _from_scored(
    "record_id, R1_FV, R1_CV, R2_FV, R2_CV, R3_FV, R3_CV, R4_FV, R4_CV")
FORWARD_CHAIN_SQL = _from_scored(
    "record_id, AcademicRiskHigh, AcademicRiskModerate, AcademicRiskLow, "
    "UrgentIntervention_CV AS UrgentIntervention, NormalIntervention_CV AS NormalIntervention")
AGGREGATE_MAXIMUM_SQL = _from_scored("record_id, Maximum_Method")
AGGREGATE_UNION_SQL = _from_scored("record_id, Union_Method")
FINAL_AGGREGATION_SQL = _from_scored(
    "record_id, UrgentIntervention_CV, NormalIntervention_CV, Maximum_Method, Union_Method")
FINAL_DECISION_SQL = _from_scored("record_id, Decision, has_evidence")

EXPLAIN_DECISIONS_SQL = "WITH " + SCORING_CTES + """,
e AS (SELECT *, CASE WHEN NOT has_evidence THEN NULL
                     WHEN Decision = 'Urgent academic intervention' THEN CASE WHEN R5_CV >= R6_CV THEN 'R5' ELSE 'R6' END
                     WHEN R7_CV >= R8_CV THEN 'R7' ELSE 'R8' END AS Final_Rule FROM sc),
g AS (SELECT *, CASE Final_Rule WHEN 'R5' THEN CASE WHEN R1_CV >= R2_CV THEN 'R1' ELSE 'R2' END
                                WHEN 'R6' THEN 'R3' WHEN 'R7' THEN 'R3' WHEN 'R8' THEN 'R4' END AS Risk_Rule FROM e)
SELECT record_id, Decision, Final_Rule, CASE WHEN has_evidence THEN Maximum_Method END AS Final_CV, Risk_Rule,
       CASE Risk_Rule WHEN 'R1' THEN R1_CV WHEN 'R2' THEN R2_CV WHEN 'R3' THEN R3_CV WHEN 'R4' THEN R4_CV END AS Risk_CV
FROM g"""

# The eight rules and a ninth: low grades without low attendance are a moderate risk, to the degree 0.80.
SCORE_CUSTOM_RULES_SQL = "WITH " + SCORING_CTES.replace("R3_CV AS AcademicRiskModerate", (
    "greatest(R3_CV, least(gpa_low, 1.0::DOUBLE - attendance_low) * 0.80::DOUBLE) AS AcademicRiskModerate")) + """
SELECT record_id, AcademicRiskHigh, AcademicRiskModerate, AcademicRiskLow, UrgentIntervention_CV, NormalIntervention_CV,
       Decision, has_evidence
FROM sc"""

_RULES = [
    ("R1", "IF GPA is low AND Attendance is low THEN AcademicRiskHigh", 0.95,
     "AcademicRiskHigh", "intermediate"),
    ("R2", "IF GPA is low AND (Attendance is low OR Workload is high) THEN AcademicRiskHigh", 0.90,
     "AcademicRiskHigh", "intermediate"),
    ("R3", "IF GPA is medium AND Attendance is low THEN AcademicRiskModerate", 0.85,
     "AcademicRiskModerate", "intermediate"),
    ("R4", "IF GPA is high AND Attendance is high THEN AcademicRiskLow", 0.95,
     "AcademicRiskLow", "intermediate"),
    ("R5", "IF AcademicRiskHigh THEN UrgentIntervention", 0.95, "UrgentIntervention", "final"),
    ("R6", "IF AcademicRiskModerate AND Workload is high THEN UrgentIntervention", 0.90,
     "UrgentIntervention", "final"),
    ("R7", "IF AcademicRiskModerate THEN NormalIntervention", 0.85, "NormalIntervention", "final"),
    ("R8", "IF AcademicRiskLow THEN NormalIntervention", 0.75, "NormalIntervention", "final"),
]

RULE_TRACE_SQL = "WITH " + SCORING_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT record_id, '{r}' AS Rule, '{d}' AS Description, "
    f"round_even({r}_FV * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS FV, {cf}::DOUBLE AS CF, "
    f"round_even({r}_CV * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS CV, {r}_CV > 0 AS Fired, "
    f"'{c}' AS Conclusion, '{t}' AS Conclusion_Type FROM sc"
    for r, d, cf, c, t in _RULES)

RULE_FIRE_COUNTS_SQL = "WITH " + SCORING_CTES + ", t AS (" + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS Rule, {r}_CV AS cv FROM sc" for r, *_ in _RULES) + """)
SELECT Rule, CAST(count(*) FILTER (WHERE cv > 0) AS BIGINT) AS n_fired,
       avg(cv) AS mean_cv, max(cv) AS max_cv
FROM t GROUP BY Rule"""

MEMBERSHIPS_LONG_SQL = "WITH " + SCORING_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT record_id, '{m}' AS Membership, {m} AS Value FROM sc"
    for m in ("gpa_low", "gpa_medium", "gpa_high", "attendance_low", "attendance_medium",
              "attendance_high", "workload_low", "workload_medium", "workload_high"))

AGGREGATION_LONG_SQL = "WITH " + SCORING_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT record_id, '{m}' AS Metric, {m} AS Value FROM sc"
    for m in ("UrgentIntervention_CV", "NormalIntervention_CV", "Maximum_Method", "Union_Method"))

OAV_TRIPLES_SQL = "WITH " + SCORING_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT record_id, 'Student' AS Object, '{a}' AS Attribute, {c} AS Value FROM sc"
    for a, c in (("GPA", "gpa_norm"), ("Attendance", "attendance_norm"),
                 ("Workload", "workload_norm")))

CONCEPT_FACTS_SQL = "WITH " + SCORING_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT record_id, '{f}' AS Fact, '{c}' AS Concept, '{p}' AS Parent, 'is-a' AS Relation, "
    f"{col} AS Value FROM sc"
    for f, c, p, col in (
        ("gpa_norm", "AcademicPerformance", "Student", "gpa_norm"),
        ("attendance_norm", "AttendanceBehavior", "Student", "attendance_norm"),
        ("workload_norm", "WorkloadLevel", "Student", "workload_norm"),
        ("AcademicRiskHigh", "HighRisk", "AcademicRisk", "AcademicRiskHigh"),
        ("AcademicRiskModerate", "ModerateRisk", "AcademicRisk", "AcademicRiskModerate"),
        ("AcademicRiskLow", "LowRisk", "AcademicRisk", "AcademicRiskLow"),
        ("UrgentIntervention", "UrgentIntervention", "Intervention", "UrgentIntervention_CV"),
        ("NormalIntervention", "NormalIntervention", "Intervention", "NormalIntervention_CV")))

DECISION_COUNTS_SQL = _from_scored("""term, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE Decision = 'Urgent academic intervention') AS BIGINT) AS n_urgent,
       CAST(count(*) FILTER (WHERE Decision = 'Urgent academic intervention' AND NOT has_evidence)
            AS BIGINT) AS n_urgent_no_evidence,
       CAST(count(*) FILTER (WHERE Decision <> 'Urgent academic intervention') AS BIGINT) AS n_normal""") + \
    " GROUP BY term"

SELECT_STUDENTS_SQL = _from_scored(
    "record_id, student_id, gpa_norm AS GPA_Fuzzy, attendance_norm AS Attendance_Fuzzy, "
    "workload_norm AS Workload_Fuzzy") + " WHERE student_id % 7 = 0"

TOP_URGENT_PER_SCHOOL_SQL = "WITH " + SCORING_CTES + """,
rk AS (SELECT upper(trim(school)) AS school, record_id, student_id, UrgentIntervention_CV,
              row_number() OVER (PARTITION BY upper(trim(school))
                                 ORDER BY UrgentIntervention_CV DESC, record_id) AS rank
       FROM sc WHERE school IS NOT NULL)
SELECT school, CAST(rank AS INT) AS rank, record_id, student_id, UrgentIntervention_CV
FROM rk WHERE rank <= 10"""

DISTRICT_RISK_SUMMARY_SQL = "WITH " + SCORING_CTES + """
SELECT s.district, CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE Decision = 'Urgent academic intervention' AND has_evidence)
            AS BIGINT) AS n_urgent_with_evidence,
       avg(UrgentIntervention_CV) AS mean_urgent_cv
FROM sc LEFT JOIN schools s ON upper(trim(sc.school)) = upper(trim(s.school))
GROUP BY s.district"""

ROW_IDENTITY_SQL = f"""
SELECT record_id, student_id,
       CAST(row_number() OVER (ORDER BY submitted_at, record_id) AS BIGINT) AS student_number
FROM ({DISTINCT_RECORDS})"""

VALIDATE_REQUIRED_COLUMNS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, 37 AS n_columns, 'ok' AS status FROM student_records"""

SCORE_EACH_SCHOOL_TERM_SQL = f"""
WITH d AS ({DISTINCT_RECORDS}),
p AS (SELECT record_id, upper(trim(school)) AS school, term, studytime,
             {_parse('G1')} AS g1n, {_parse('G2')} AS g2n, {_parse('G3')} AS g3n,
             CASE WHEN isfinite(absences) THEN absences END AS abs_c FROM d),
b AS (SELECT *, (g1n + g2n + g3n) / 3.0::DOUBLE / 5.0::DOUBLE AS gpa_raw,
             CAST(studytime AS DOUBLE) AS wl_raw FROM p),
gmx AS (SELECT greatest(coalesce(max(abs_c), 1.0::DOUBLE), 1.0::DOUBLE) AS m FROM b),
ga AS (SELECT b.*, 100.0::DOUBLE - abs_c / gmx.m * 60.0::DOUBLE AS gatt FROM b, gmx),
gmd AS (SELECT median(gpa_raw) AS ggm, median(gatt) AS gam, median(wl_raw) AS gwm FROM ga),
mx AS (SELECT school, term, greatest(coalesce(max(abs_c), 1.0::DOUBLE), 1.0::DOUBLE) AS m
       FROM b GROUP BY school, term),
a AS (SELECT b.*, 100.0::DOUBLE - abs_c / mx.m * 60.0::DOUBLE AS att_raw
      FROM b JOIN mx ON b.school IS NOT DISTINCT FROM mx.school AND b.term = mx.term),
md AS (SELECT school, term, median(gpa_raw) AS gm, median(att_raw) AS am, median(wl_raw) AS wm
       FROM a GROUP BY school, term),
f AS (SELECT a.*, coalesce(gpa_raw, md.gm, ggm) AS GPA, coalesce(att_raw, md.am, gam) AS Attendance,
             coalesce(wl_raw, md.wm, gwm) AS Workload
      FROM a JOIN md ON a.school IS NOT DISTINCT FROM md.school AND a.term = md.term, gmd),
""" + SCORING_CTES[SCORING_CTES.index("n AS ("):] + """
SELECT record_id, school, term, UrgentIntervention_CV, NormalIntervention_CV, Decision, has_evidence
FROM sc"""

ADVISE_ONE_STUDENT_SQL = "WITH " + SCORING_CTES + """,
num AS (SELECT record_id, row_number() OVER (ORDER BY submitted_at, record_id) AS student_number
        FROM sc),
tr AS (""" + RULE_TRACE_SQL[len("WITH " + SCORING_CTES):] + """)
SELECT tr.record_id, Rule, Description, FV, CF, CV, Fired, Conclusion, Conclusion_Type, sc.Decision
FROM tr JOIN num ON tr.record_id = num.record_id JOIN sc ON sc.record_id = tr.record_id
WHERE num.student_number = 25"""
