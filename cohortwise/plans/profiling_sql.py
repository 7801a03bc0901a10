"""Plain-SQL statements of the profiles, for checking the Spark jobs (DuckDB)."""

NUMERIC_COLUMNS = ("record_id", "student_id", "age", "Medu", "Fedu", "traveltime", "studytime",
                   "failures", "famrel", "freetime", "goout", "Dalc", "Walc", "health", "absences")
TEXT_COLUMNS = ("school", "term", "sex", "address", "famsize", "Pstatus", "Mjob", "Fjob", "reason",
                "guardian", "schoolsup", "famsup", "paid", "activities", "nursery", "higher",
                "internet", "romantic", "G1", "G2", "G3")


def _numeric(c: str, source: str = "student_records", by: str = "") -> str:
    x = f"CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"
    keys = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    return (f"SELECT {keys}'{c}' AS column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, "
            f"CASE WHEN count(x) >= 2 THEN sqrt(sum((x - mu) * (x - mu)) / (count(x) - 1)) END AS std, "
            f"min(x) AS min, "
            f"quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, "
            f"quantile_cont(x, 0.75) AS p75, max(x) AS max "
            f"FROM (SELECT {keys}{x} AS x, CAST(avg(CAST({x} AS DECIMAL(38, 6))) "
            f"OVER (PARTITION BY {by or 'NULL'}) AS DOUBLE) AS mu "
            f"FROM {source}){group}")


def _text(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS count, "
            f"CAST(count(v) AS BIGINT) AS \"unique\", first(v ORDER BY n DESC, v) AS top, "
            f"CAST(max(n) AS BIGINT) AS freq "
            f"FROM (SELECT {c} AS v, count(*) AS n FROM student_records WHERE {c} IS NOT NULL "
            f"GROUP BY 1)")


PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(_numeric(c) for c in NUMERIC_COLUMNS)
PROFILE_CATEGORICAL_SQL = "\nUNION ALL\n".join(_text(c) for c in TEXT_COLUMNS)

PROFILE_AND_EXPORT_SQL = (
    "SELECT column_name, count, CAST(NULL AS BIGINT) AS \"unique\", CAST(NULL AS VARCHAR) AS top, "
    "CAST(NULL AS BIGINT) AS freq, mean, std, min, p25, p50, p75, max FROM ("
    + PROFILE_NUMERIC_SQL + ")\nUNION ALL\n"
    "SELECT column_name, count, \"unique\", top, freq, CAST(NULL AS DOUBLE) AS mean, "
    "CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS p25, "
    "CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, CAST(NULL AS DOUBLE) AS max FROM ("
    + PROFILE_CATEGORICAL_SQL + ")")

_SCHOOL_SOURCE = ("(SELECT * EXCLUDE (school), upper(trim(school)) AS school FROM student_records "
                  "QUALIFY row_number() OVER (PARTITION BY record_id) = 1)")
PROFILE_EACH_SCHOOL_SQL = "\nUNION ALL\n".join(
    _numeric(c, _SCHOOL_SOURCE, "school") for c in NUMERIC_COLUMNS[2:])
