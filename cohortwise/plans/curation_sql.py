"""Plain-SQL statements of the curation results, for checking the Spark jobs (DuckDB)."""

from cohortwise.plans.advising_sql import DISTINCT_RECORDS, SCORING_CTES, _parse, scoring_over

_CURRENT = """SELECT * FROM student_records
QUALIFY row_number() OVER (PARTITION BY student_id, term ORDER BY submitted_at DESC, record_id DESC) = 1"""

UPSERT_CURRENT_RECORDS_SQL = f"""
SELECT student_id, term, record_id, submitted_at, school, studytime, absences, G1, G2, G3
FROM ({_CURRENT})"""

STREAM_UPSERT_RECORDS_SQL = f"SELECT student_id, term, record_id, submitted_at FROM ({_CURRENT})"


def _unparsable(g):
    t = f"regexp_replace({g}, '^\\s+|\\s+$', '', 'g')"
    return f"({g} IS NOT NULL AND {t} <> '' AND {t} <> 'NA' AND {_parse(g)} IS NULL)"


def _out_of_range(g):
    return f"coalesce({_parse(g)} < 0 OR {_parse(g)} > 20, false)"


_REASONS = f"""
SELECT record_id, school, term,
  [CASE WHEN school IS NULL OR trim(school) = '' THEN 'school_missing' END,
   CASE WHEN {_unparsable('G1')} OR {_unparsable('G2')} OR {_unparsable('G3')}
        THEN 'grade_unparsable' END,
   CASE WHEN {_out_of_range('G1')} OR {_out_of_range('G2')} OR {_out_of_range('G3')}
        THEN 'grade_out_of_range' END,
   CASE WHEN coalesce(isnan(absences) OR isinf(absences) OR absences < 0, false)
        THEN 'absences_invalid' END,
   CASE WHEN coalesce(age < 15 OR age > 22, false) THEN 'age_out_of_range' END,
   CASE WHEN coalesce(studytime < 1 OR studytime > 4, false) THEN 'studytime_out_of_range' END
  ] AS reasons
FROM ({DISTINCT_RECORDS})"""

QUARANTINE_INVALID_RECORDS_SQL = f"""
SELECT record_id, reason, school, term
FROM (SELECT record_id, school, term, unnest(reasons) AS reason FROM ({_REASONS}))
WHERE reason IS NOT NULL"""

INGEST_STUDENT_RECORDS_SQL = f"""
SELECT record_id, student_id, upper(trim(school)) AS school, term, submitted_at, studytime,
       absences, {_parse('G1')} AS G1, {_parse('G2')} AS G2, {_parse('G3')} AS G3
FROM ({DISTINCT_RECORDS})
WHERE record_id NOT IN (SELECT record_id FROM ({QUARANTINE_INVALID_RECORDS_SQL}))"""

_PAIRS = """SELECT student_id, term, absent_on, lesson, bool_or(coalesce(excused, false)) AS excused
FROM absence_events GROUP BY ALL"""

STREAM_ATTENDANCE_TOTALS_SQL = f"""
SELECT student_id, term, CAST(count(*) AS BIGINT) AS n_absences,
       CAST(count(*) FILTER (WHERE excused) AS BIGINT) AS n_excused
FROM ({_PAIRS}) GROUP BY student_id, term"""

WEEKLY_ABSENCES_BY_SCHOOL_SQL = """
SELECT school, CAST(date_trunc('week', absent_on) AS DATE) AS week_start,
       CAST(count(DISTINCT (student_id, absent_on, lesson)) AS BIGINT) AS n_absences,
       CAST(count(DISTINCT student_id) AS BIGINT) AS n_students
FROM absence_events GROUP BY ALL"""

STREAM_LATEST_GRADES_SQL = """
SELECT student_id, term, period,
       arg_max_null(grade, (recorded_at, event_id)) AS grade,
       CAST(count(DISTINCT event_id) AS BIGINT) AS n_postings
FROM grade_events GROUP BY student_id, term, period"""

RECONCILE_ABSENCES_SQL = f"""
WITH c AS ({_CURRENT}), t AS ({STREAM_ATTENDANCE_TOTALS_SQL})
SELECT coalesce(c.student_id, t.student_id) AS student_id, coalesce(c.term, t.term) AS term,
       CASE WHEN isfinite(c.absences) THEN c.absences END AS reported,
       CAST(coalesce(t.n_absences, 0) AS BIGINT) AS counted,
       CASE WHEN isfinite(c.absences) THEN c.absences END - coalesce(t.n_absences, 0) AS difference
FROM c FULL OUTER JOIN t ON c.student_id = t.student_id AND c.term = t.term"""

INCREMENTAL_RESCORE_SQL = "WITH " + scoring_over(_CURRENT) + """
SELECT student_id, term, record_id, UrgentIntervention_CV, NormalIntervention_CV, Decision,
       has_evidence FROM sc"""

RISK_TRANSITIONS_SQL = "WITH " + scoring_over(_CURRENT) + """,
pr AS (SELECT term AS from_term, Decision AS from_decision,
              lead(term) OVER (PARTITION BY student_id ORDER BY term) AS to_term,
              lead(Decision) OVER (PARTITION BY student_id ORDER BY term) AS to_decision FROM sc)
SELECT from_term, to_term, from_decision, to_decision, CAST(count(*) AS BIGINT) AS n_students
FROM pr WHERE to_term IS NOT NULL GROUP BY ALL"""

PUBLISH_SCORES_BY_TERM_SQL = f"""
WITH d AS ({_CURRENT}),
p AS (SELECT *, {_parse('G1')} AS g1n, {_parse('G2')} AS g2n, {_parse('G3')} AS g3n,
             CASE WHEN isfinite(absences) THEN absences END AS abs_c FROM d),
b AS (SELECT *, (g1n + g2n + g3n) / 3.0::DOUBLE / 5.0::DOUBLE AS gpa_raw,
             CAST(studytime AS DOUBLE) AS wl_raw FROM p),
gmx AS (SELECT greatest(coalesce(max(abs_c), 1.0::DOUBLE), 1.0::DOUBLE) AS m FROM b),
ga AS (SELECT b.*, 100.0::DOUBLE - abs_c / gmx.m * 60.0::DOUBLE AS gatt FROM b, gmx),
gmd AS (SELECT median(gpa_raw) AS ggm, median(gatt) AS gam, median(wl_raw) AS gwm FROM ga),
mx AS (SELECT term, greatest(coalesce(max(abs_c), 1.0::DOUBLE), 1.0::DOUBLE) AS m
       FROM b GROUP BY term),
a AS (SELECT b.*, 100.0::DOUBLE - abs_c / mx.m * 60.0::DOUBLE AS att_raw
      FROM b JOIN mx ON b.term = mx.term),
md AS (SELECT term, median(gpa_raw) AS gm, median(att_raw) AS am, median(wl_raw) AS wm
       FROM a GROUP BY term),
f AS (SELECT a.*, coalesce(gpa_raw, md.gm, ggm) AS GPA, coalesce(att_raw, md.am, gam) AS Attendance,
             coalesce(wl_raw, md.wm, gwm) AS Workload
      FROM a JOIN md ON a.term = md.term, gmd),
""" + SCORING_CTES[SCORING_CTES.index("n AS ("):] + """
SELECT term, student_id, record_id, UrgentIntervention_CV, NormalIntervention_CV, Decision FROM sc"""

_EVENT_INPUT = f"""
SELECT c.record_id, c.student_id, c.term, c.studytime,
       CAST(coalesce(t.n_absences, 0) AS DOUBLE) AS absences,
       CAST(g.G1 AS VARCHAR) AS G1, CAST(g.G2 AS VARCHAR) AS G2, CAST(g.G3 AS VARCHAR) AS G3,
       CAST(g.G1 AS DOUBLE) AS e1, CAST(g.G2 AS DOUBLE) AS e2, CAST(g.G3 AS DOUBLE) AS e3
FROM ({_CURRENT}) c
LEFT JOIN (SELECT student_id, term,
                  max(grade) FILTER (WHERE period = 1) AS G1,
                  max(grade) FILTER (WHERE period = 2) AS G2,
                  max(grade) FILTER (WHERE period = 3) AS G3
           FROM ({STREAM_LATEST_GRADES_SQL}) GROUP BY student_id, term) g
  ON c.student_id = g.student_id AND c.term = g.term
LEFT JOIN ({STREAM_ATTENDANCE_TOTALS_SQL}) t ON c.student_id = t.student_id AND c.term = t.term"""

STREAM_EVENT_RESCORE_SQL = "WITH " + scoring_over(_EVENT_INPUT) + """
SELECT student_id, term, e1 AS G1, e2 AS G2, e3 AS G3, absences, UrgentIntervention_CV,
       NormalIntervention_CV, Decision FROM sc"""

_BY_DEADLINE = """SELECT r.* FROM student_records r JOIN terms t ON trim(r.term) = trim(t.term)
WHERE r.submitted_at < t.grades_due + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY student_id, r.term ORDER BY submitted_at DESC, record_id DESC) = 1"""

SCORE_AT_DEADLINE_SQL = f"""
WITH today AS ({PUBLISH_SCORES_BY_TERM_SQL}),
deadline AS ({PUBLISH_SCORES_BY_TERM_SQL.replace(_CURRENT, _BY_DEADLINE)})
SELECT today.student_id, today.term, deadline.Decision AS deadline_decision, deadline.UrgentIntervention_CV AS deadline_urgent_cv,
       today.Decision AS current_decision, today.UrgentIntervention_CV AS current_urgent_cv
FROM today LEFT JOIN deadline ON today.student_id = deadline.student_id AND today.term = deadline.term"""
