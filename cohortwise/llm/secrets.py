"""Secret scans over every historical version of a text, each content scanned once.

Contents are addressed by their SHA-256. A ledger, two append-only Parquet tables in
one folder, remembers which content was scanned by which version of which rule, and
where secrets were found (positions only, never the secrets). A scan reads the text of
just those contents that some current rule has not seen, and joins all findings back
to every path that ever held the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.llm.scratch import free_name, scratch_folder, written


@dataclass(frozen=True)
class Rule:
    """A pattern of secrets. ``least`` is the length that ``group`` of a match must have.

    Matches are the leftmost ones that do not overlap; too short ones still count as
    read. Raise ``version`` with any change, so that known contents are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


LINE_BREAK = r"(?:\r?\n|\\r\\n|\\n)[\x20\t]*+"  # or as escaped in strings
#: A private key from its first line to the END line of the same kind. Where that is missing,
#: to the end of the base64 lines, of which only the last may be short.
PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]{0,40})PRIVATE KEY-----(?:[^-]*+(?:-{1,4}+[^-]++)*+-----END \1PRIVATE KEY-----|"
    rf"(?:{LINE_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:(?:{LINE_BREAK})++[A-Za-z0-9+/]{{40,}}+={{0,2}}+)*+"
    rf"(?:{LINE_BREAK}[A-Za-z0-9+/]++={{0,2}}+(?![\x20\t]*+[^\s\\\"']))?+)")

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
FOUND = "blob binary, rule int, version int, start int, end int"
SCANNED = "blob binary, rule string, version int"


def content_address(text: Column) -> Column:
    """SHA-256 of the UTF-8 text, 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _spans(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings in ``text`` for the rules named in ``wanted``; positions in code points from zero."""
    for i, rule in enumerate(rules):
        wanted = F.array_contains("wanted", rule.kind)
        texts = texts.withColumn(f"m{i}", F.when(wanted, F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))))
    texts = texts.filter(" or ".join(f"size(m{i}) > 0" for i in range(len(rules))))
    hits = [F.when(F.size(f"m{i}") > 0, F.struct(
        F.lit(i).alias("rule"), F.col(f"m{i}").alias("match"),
        F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"))) for i, rule in enumerate(rules)]
    matches = (texts.select("blob", F.explode(F.array(*hits)).alias("hit")).filter("hit is not null")
               .select("blob", "hit.rule", F.posexplode(F.arrays_zip("hit.match", "hit.gap")).alias("at", "pair"))
               .filter("pair.match is not null")
               .select("blob", "rule", "at", F.col("pair.match").alias("match"), F.col("pair.gap").alias("gap"))
               .distinct())  # rows that repeat both id and text
    ahead = Window.partitionBy("blob", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("match")
    end = F.sum(F.col("gap") + length).over(ahead)
    long_enough = F.lit(False)
    for i, rule in enumerate(rules):
        own = F.length(F.regexp_extract("match", rule.pattern, rule.group)) >= rule.least
        long_enough = F.when(F.col("rule") == i, own).otherwise(long_enough)
    version = F.element_at(F.array(*[F.lit(rule.version) for rule in rules]), F.col("rule") + 1)
    return matches.select("blob", "rule", version.alias("version"), (end - length).cast("int").alias("start"),
                          end.cast("int").alias("end"), long_enough.alias("ok")).filter("ok").drop("ok")


def scan_secrets(versions: DataFrame, *, id: str = "doc_id", text: str = "text", ledger: str | None = None,
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``id``, ``blob`` and ``spans`` for every row of ``versions`` (a path's text at some time).

    ``spans`` is an array of (start, rule, end), where ``rule`` is the place in
    ``rules`` and positions are code points, end exclusive; sorted, empty if nothing
    was found. ``ledger`` is the folder that remembers scans between runs; without one
    the run keeps its own. Null texts count as empty, repeated rows and equal texts are
    scanned once and get equal spans.
    """
    spark = versions.sparkSession
    ledger = ledger or scratch_folder(spark, "secret-ledger")
    scanned, findings = f"{ledger}/scanned", f"{ledger}/findings"
    source = versions.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    paths = written(source.select("id", content_address(F.col("text")).alias("blob")), "content-addresses")
    pairs = F.explode(F.array(*[F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version")) for r in rules]))
    unseen = (paths.groupBy("blob").agg(F.min(F.struct("id")).alias("first")).withColumn("pair", pairs)
              .select("blob", F.col("first.id").alias("at"), "pair.*")
              .join(_read(spark, scanned, SCANNED), ["blob", "rule", "version"], "left_anti"))
    unseen = written(unseen, "unseen")
    wanted = unseen.groupBy("blob", "at").agg(F.collect_set("rule").alias("wanted"))
    texts = source.join(wanted, source["id"].eqNullSafe(wanted["at"])).filter(content_address(F.col("text")) == F.col("blob"))
    _spans(texts.select("blob", "text", "wanted"), rules).write.mode("append").parquet(findings)
    # Only now do the contents count as scanned: a run that stops before this line scans them again.
    unseen.select("blob", "rule", "version").write.mode("append").parquet(scanned)
    current = F.array(*[F.lit(r.version) for r in rules])
    found = (_read(spark, findings, FOUND).filter(F.col("version") == F.get(current, F.col("rule")))
             .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", "rule", "end"))).alias("spans")))
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    return paths.join(found, "blob", "left").select(
        F.col("id").alias(id), "blob", F.coalesce("spans", none).alias("spans"))


def describe_spans(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, *, id: str = "doc_id", text: str = "text", ledger: str | None = None,
                   mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Secrets that overlap or touch become one mark. Texts without secrets are unchanged.
    """
    found = (scan_secrets(docs, id=id, text=text, ledger=ledger, rules=rules).filter(F.size("spans") > 0)
             .select(F.col(f"`{id}`").alias("found_id"), F.col("blob").alias("found_blob"), "spans").distinct())
    renamed = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    own_id, own = f"c{docs.columns.index(id)}", f"c{docs.columns.index(text)}"
    spans = F.col("spans")

    def piece(span: Column, i: Column) -> Column:
        before = F.when(i == 0, 0).otherwise(F.array_max(F.transform(F.slice(spans, 1, i), lambda s: s["end"])))
        clear = F.col(own).substr(before + 1, span["start"] - before)
        return F.when((i == 0) | (span["start"] > before), F.concat(clear, F.lit(mark))).otherwise("")

    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    changed = F.concat(F.array_join(F.transform(spans, piece), ""), F.col(own).substr(end + 1, F.length(own)))
    same = renamed[own_id].eqNullSafe(found["found_id"]) & (content_address(F.col(own)) == found["found_blob"])
    joined = renamed.join(found, same, "left").withColumn(own, F.when(spans.isNull(), F.col(own)).otherwise(changed))
    return joined.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])
