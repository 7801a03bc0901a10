"""Plain-SQL statements of the feature-preparation results (DuckDB)."""

from cohortwise.plans.advising_sql import DISTINCT_RECORDS, _parse

# Clustering columns in block order: the numeric block, then the categorical block.
NUMERIC = ("age", "Medu", "Fedu", "traveltime", "studytime", "failures", "famrel", "freetime",
           "goout", "Dalc", "Walc", "health", "absences", "G1", "G2")
CATEGORICAL = ("sex", "address", "famsize", "Pstatus", "Mjob", "Fjob", "reason", "guardian",
               "schoolsup", "famsup", "paid", "activities", "nursery", "higher", "internet",
               "romantic")


def _value(c: str) -> str:
    if c in ("G1", "G2"):
        return _parse(c)
    return f"(CASE WHEN isfinite(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END)"


_PARSED = (f"SELECT record_id, {', '.join(_value(c) + ' AS ' + c for c in NUMERIC)}, "
           f"{', '.join(CATEGORICAL)} FROM ({DISTINCT_RECORDS})")
_MEDIANS = f"SELECT {', '.join(f'median({c}) AS m_{c}' for c in NUMERIC)} FROM ({_PARSED})"
_IMPUTED = (f"SELECT record_id, {', '.join(f'coalesce({c}, m_{c}) AS {c}' for c in NUMERIC)} "
            f"FROM ({_PARSED}), ({_MEDIANS})")
IMPUTE_NUMERIC_SQL = _IMPUTED

_MOMENTS = (f"SELECT {', '.join(f'avg({c}) AS a_{c}, stddev_pop({c}) AS s_{c}' for c in NUMERIC)} "
            f"FROM ({_IMPUTED})")
STANDARD_SCALE_SQL = (
    "SELECT record_id, " + ", ".join(
        f"({c} - a_{c}) / CASE WHEN s_{c} > 0 THEN s_{c} ELSE 1.0 END AS {c}" for c in NUMERIC)
    + f" FROM ({_IMPUTED}), ({_MOMENTS})")


def _mode(c: str) -> str:
    return (f"(SELECT {c} FROM ({DISTINCT_RECORDS}) WHERE {c} IS NOT NULL "
            f"GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)")


IMPUTE_CATEGORICAL_SQL = (
    "SELECT record_id, " + ", ".join(f"coalesce({c}, {_mode(c)}) AS {c}" for c in CATEGORICAL)
    + f" FROM ({DISTINCT_RECORDS})")

SELECT_FEATURES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, 'numeric' AS role, {i} AS position" for i, c in enumerate(NUMERIC)]
    + [f"SELECT '{c}', 'categorical', {i}" for i, c in enumerate(CATEGORICAL)]
    + [f"SELECT '{c}', 'dropped', CAST(NULL AS INTEGER)"
       for c in ("record_id", "student_id", "school", "term", "submitted_at", "G3")])

DATASET_SHAPE_SQL = (
    "SELECT CAST((SELECT count(*) FROM student_records) AS BIGINT) AS n_rows, 37 AS n_columns, "
    "CAST((SELECT count(DISTINCT record_id) FROM student_records) AS BIGINT) AS n_records, "
    "CAST(15 + " + " + ".join(f"(SELECT count(DISTINCT {c}) FROM student_records)"
                              for c in CATEGORICAL) + " AS INTEGER) AS n_features")
