"""Reading the intake from semicolon-separated text files.

Types are inferred from the data: a column is a bigint when every non-empty
field is an integer that fits, a double when every
field is a number (``NaN`` and ``inf`` included), a timestamp when every field
is an ISO timestamp, and text otherwise. Empty fields and the token ``NA``
are missing; other text is kept byte for byte, surrounding spaces included.

Result tables are written as comma-separated files that ``read_exact`` reads back
unchanged: no token stands for a missing value, only an empty field does, while an empty
text is a quoted one.

Inference is one aggregate pass over the text, which notes per column the narrowest types
that its values fit, then a typed projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwise.sources.text_rows import read_rows

MISSING_TOKENS = ("NA",)
PLACE = "place in the files"

INTEGER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|inf|Infinity)$"
ISO_TIMESTAMP = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                 r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?$")


def _kind(c: str):
    """Bit of the narrowest type that a value fits: 1 bigint, 2 double, 4 timestamp, 8 text; null where it is missing."""
    v = F.col(c)
    return (F.when(v.isNull(), F.lit(None).cast("int"))
            .when(v.rlike(INTEGER) & v.try_cast("bigint").isNotNull(), 1)
            .when(v.rlike(NUMBER), 2)
            .when(v.rlike(ISO_TIMESTAMP) & v.try_cast("timestamp").isNotNull(), 4)
            .otherwise(8))


def infer_types(text: DataFrame) -> dict[str, str]:
    """The narrowest type every non-missing value of each column fits."""
    row = text.agg(*[F.bit_or(_kind(c)).alias(c) for c in text.columns]).first()
    types = {0: "bigint", 1: "bigint", 2: "double", 3: "double", 4: "timestamp"}
    return {c: types.get(kinds or 0, "string") for c, kinds in zip(text.columns, row)}


def _cast(c: str, t: str):
    if t == "double":
        v = F.col(c)
        return (F.when(v.rlike(r"^[+-]?inf$"),
                       F.when(v.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
                .otherwise(v.try_cast("double")))
    return F.col(c) if t == "string" else F.col(c).try_cast(t)


def read_text(spark: SparkSession, path: str, sep: str = ";", place: str | None = None) -> DataFrame:
    """Every column as text, missing tokens as null; ``place`` may name a column for the row's place, from 1."""
    text = read_rows(spark, path, sep, place or PLACE)
    return text.select(*([place] if place else []),
                       *[F.when((F.col(c) != "") & ~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c)
                         for c in text.columns if c != (place or PLACE)])


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Read files whose columns have declared types; columns beyond ``schema`` stay text."""
    text = read_text(spark, path, sep)
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    return text.select(*[_cast(c, types.get(c, "string")).alias(c) for c in text.columns])


def _typed(text: DataFrame) -> DataFrame:
    types = infer_types(text)
    return text.select(*[_cast(c, types[c]).alias(c) for c in text.columns])


def read_student_csv(spark: SparkSession, path: str, sep: str = ";", place: str | None = None) -> DataFrame:
    """Read semicolon-separated intake files with a header line, inferring types.

    A missing path raises an error from the reader. ``place`` as in ``read_text``.
    """
    return _typed(read_text(spark, path, sep, place))


def write_exact(df: DataFrame, path: str) -> None:
    """Write comma-separated files with a header line, from which ``read_exact`` gets every value back."""
    (df.write.mode("errorifexists").option("header", True).option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", False).option("escape", '"').option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def read_exact(spark: SparkSession, path: str) -> DataFrame:
    """Read files that ``write_exact`` wrote, inferring types; text comes back as it was."""
    return _typed(read_rows(spark, path, ",", PLACE).drop(PLACE))


def write_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write a table as semicolon-separated text with one header line."""
    (df.write.mode("errorifexists").option("sep", sep).option("header", True)
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))
