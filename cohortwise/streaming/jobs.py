"""Structured Streaming jobs over the intake and the event feeds.

Each stream reads Parquet files as they land, with a declared schema. A keyed
aggregation whose value only grows in one direction (latest-wins by a total order,
any-true flags) condenses every micro-batch, and ``foreachBatch`` appends the result to a
committed update log (``sources.tables.UpdateLog``). The same aggregation over the log
gives the current state, so re-delivered rows change nothing, and no second copy
of every key is kept in a state store. Totals, weekly counts and
current grades are tables of their own: a micro-batch recomputes just the groups
it touched and appends them, so reading a result never goes back to the events.

The checkpoint records consumed files, so a restarted
query resumes where it stopped; a micro-batch replayed after a failure is
logged again as a new attempt of the same batch, and only the newest attempt
counts, so nothing is lost or counted twice. No watermark is used: every
event counts whatever its delay, so the log holds every distinct key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import curation as cur
from cohortwise.operators.scoring import score_records
from cohortwise.session import stable
from cohortwise.sources.intake import (ABSENCE_EVENT_SCHEMA, GRADE_EVENT_SCHEMA, INTAKE_SCHEMA,
                                       table_path)
from cohortwise.sources.tables import UpdateLog, _fs, job_root, publish, read_published


def run_stream(spark: SparkSession, source: str, schema, state_root: str, name: str, job,
               max_files: int | None = None, after_batch=None) -> None:
    """Consume every file available under ``source`` and stop (``availableNow``).

    ``source`` is a landing folder (or glob), or one file whose folder is
    watched for files of that name. ``job.log`` receives each micro-batch as
    ``job.build`` condenses it. The checkpoint lives under ``state_root``, so a second run
    resumes rather than restarts.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, p = _fs(spark, source)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        source = p.getParent().toString()

    def handle(batch: DataFrame, batch_id: int) -> None:
        job.log.append(job.build(batch), batch_id)
        job.maintain(batch_id)
        if after_batch is not None:
            after_batch()

    query = (reader.parquet(source).writeStream.foreachBatch(handle)
             .option("checkpointLocation", os.path.join(state_root, "_checkpoints", name))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"Stream {name} failed: {query.exception()}")


def _refresh(job, table: UpdateLog, groups: dict[str, Column],
             build: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
    """Recompute the groups of ``table`` that hold keys of a micro-batch."""
    rows = job.log.rows()
    if batch_id == 0:  # Nothing came before: the batch holds every group whole, and each key once.
        table.append(build(rows.drop("batch")), batch_id)
        return
    touched = rows.where(F.col("batch") == batch_id).select(*[c.alias(f"__{name}") for name, c in groups.items()]).distinct()
    same = [c.eqNullSafe(F.col(f"__{name}")) for name, c in groups.items()]
    table.append(build(job.build(rows.drop("batch").join(touched, same, "left_semi"))), batch_id)


def _flatten(agg: DataFrame, keys: list[str], field: str) -> DataFrame:
    return agg.select(*keys, f"{field}.*")


class RecordsStream:
    """Current record per (student, term) from a stream of submissions."""

    KEYS = ["student_id", "term"]

    def __init__(self, spark: SparkSession, state_root: str):
        self.log = UpdateLog(spark, state_root, "current_records_log")

    def build(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in self.KEYS + ["submitted_at", "record_id"]]
        latest = F.max(F.struct("submitted_at", "record_id", *rest)).alias("w")
        return _flatten(rows.groupBy(*self.KEYS).agg(latest), self.KEYS, "w")

    def maintain(self, batch_id: int) -> None:
        """The log of changed records is the table itself."""

    def current(self) -> DataFrame | None:
        rows = self.log.rows()
        return None if rows is None else self.build(rows.drop("batch"))


class AbsenceStream:
    """Distinct absences, running totals and weekly counts from absence events."""

    KEYS = ["student_id", "term", "school", "absent_on", "lesson"]

    def __init__(self, spark: SparkSession, state_root: str):
        self.log = UpdateLog(spark, state_root, "absence_pairs_log")
        self.by_student = UpdateLog(spark, state_root, "attendance_totals")
        self.by_week = UpdateLog(spark, state_root, "weekly_absences")

    def build(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.KEYS).agg(
            F.max(F.coalesce(F.col("excused"), F.lit(False))).alias("excused"))

    def maintain(self, batch_id: int) -> None:
        student = {c: F.col(c) for c in ("student_id", "term")}
        week = {"school": F.col("school"), "week_start": cur.week_start("absent_on")}
        _refresh(self, self.by_student, student, cur.attendance_totals, batch_id)
        _refresh(self, self.by_week, week, cur.weekly_absences, batch_id)

    def totals(self) -> DataFrame | None:
        return self.by_student.latest(["student_id", "term"])

    def weekly(self) -> DataFrame | None:
        return self.by_week.latest(["school", "week_start"])


class GradeStream:
    """Distinct postings and current grades from the grade posting stream."""

    KEYS = ["student_id", "term", "period", "event_id"]

    def __init__(self, spark: SparkSession, state_root: str):
        self.log = UpdateLog(spark, state_root, "grade_postings_log")
        self.by_period = UpdateLog(spark, state_root, "current_grades")

    def build(self, rows: DataFrame) -> DataFrame:
        posting = F.max(F.struct("recorded_at", "grade")).alias("p")
        return _flatten(rows.groupBy(*self.KEYS).agg(posting), self.KEYS, "p")

    def maintain(self, batch_id: int) -> None:
        period = {c: F.col(c) for c in ("student_id", "term", "period")}
        _refresh(self, self.by_period, period, cur.latest_grades, batch_id)

    def grades(self) -> DataFrame | None:
        return self.by_period.latest(["student_id", "term", "period"])


def _state_root(spark: SparkSession, out_dir: str | None, name: str, root: str) -> str:
    return job_root(spark, out_dir, os.path.join("event-logs", name), root)


def stream_upsert_records(spark: SparkSession, root: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Current record per (student, term) maintained from the submission stream."""
    state = _state_root(spark, out_dir, "records", root)
    job = RecordsStream(spark, state)
    run_stream(spark, table_path(root, "student_records"), INTAKE_SCHEMA, state, "records", job)
    return job.current().select("student_id", "term", "record_id", "submitted_at")


def stream_attendance_totals(spark: SparkSession, root: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Running absence totals per (student, term) from the absence event stream."""
    state = _state_root(spark, out_dir, "absences", root)
    job = AbsenceStream(spark, state)
    run_stream(spark, table_path(root, "absence_events"), ABSENCE_EVENT_SCHEMA, state,
               "absences", job)
    return job.totals().select("student_id", "term", "n_absences", "n_excused")


def weekly_absences_by_school(spark: SparkSession, root: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Absences per school and Monday-starting week, late events included."""
    state = _state_root(spark, out_dir, "absences", root)
    job = AbsenceStream(spark, state)
    run_stream(spark, table_path(root, "absence_events"), ABSENCE_EVENT_SCHEMA, state,
               "absences", job)
    return job.weekly().select("school", "week_start", "n_absences", "n_students")


def stream_latest_grades(spark: SparkSession, root: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Current grade per (student, term, period) from the grade posting stream."""
    state = _state_root(spark, out_dir, "grades", root)
    job = GradeStream(spark, state)
    run_stream(spark, table_path(root, "grade_events"), GRADE_EVENT_SCHEMA, state, "grades", job)
    return job.grades().select("student_id", "term", "period", "grade", "n_postings")


def rescore_from_events(current: DataFrame, grades: DataFrame, totals: DataFrame) -> DataFrame:
    """Score current records with event-derived grades and absence counts.

    Grades pivot per period (null without a posting); absences are the event
    count (0 without events); studytime comes from the current record.
    """
    g = grades.groupBy("student_id", "term").agg(*[
        F.max(F.when(F.col("period") == p, F.col("grade"))).cast("double").alias(f"G{p}")
        for p in (1, 2, 3)])
    base = (current.select("student_id", "term", "record_id", "studytime")
            .join(g, ["student_id", "term"], "left")
            .join(totals.select("student_id", "term", "n_absences"), ["student_id", "term"], "left")
            .withColumn("absences", F.coalesce(F.col("n_absences"), F.lit(0)).cast("double"))
            .withColumns({f"G{p}": F.col(f"G{p}").cast("string") for p in (1, 2, 3)}))
    scored = score_records(stable(base))  # Scoring passes over its input several times.
    return scored.select("student_id", "term", *[F.col(f"G{p}").cast("double").alias(f"G{p}")
                                                  for p in (1, 2, 3)],
                         "absences", "UrgentIntervention_CV", "NormalIntervention_CV", "Decision")


def stream_event_rescore(spark: SparkSession, root: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Rescore students as submissions, grade postings and absences stream in.

    After every micro-batch of any of the three streams the scored table is
    rebuilt from the current state tables and republished. Students without
    absence events have 0 absences; before any grade is posted there is nothing
    to score.
    """
    state = _state_root(spark, out_dir, "rescore", root)
    records, grades, absences = (RecordsStream(spark, state), GradeStream(spark, state),
                                 AbsenceStream(spark, state))

    def refresh():
        current, posted, totals = records.current(), grades.grades(), absences.totals()
        if current is None or posted is None:
            return
        if totals is None:
            totals = spark.createDataFrame([], "student_id long, term string, n_absences long")
        publish(rescore_from_events(current, posted, totals), state, "event_scores")

    run_stream(spark, table_path(root, "student_records"), INTAKE_SCHEMA, state, "records",
               records, after_batch=refresh)
    run_stream(spark, table_path(root, "grade_events"), GRADE_EVENT_SCHEMA, state, "grades",
               grades, after_batch=refresh)
    run_stream(spark, table_path(root, "absence_events"), ABSENCE_EVENT_SCHEMA, state,
               "absences", absences, after_batch=refresh)
    return read_published(spark, state, "event_scores")
