"""Profiles, curation laws, table publishing and streams."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F
from cohortwise.operators.identity import number_rows
from cohortwise.sources.tables import publish, read_published
from cohortwise.streaming.jobs import AbsenceStream, run_stream

SUBMISSIONS = "record_id long, student_id long, term string, submitted_at timestamp, absences double"


def test_row_numbers_are_consecutive(spark):
    import datetime
    base = datetime.datetime(2024, 1, 1)
    rows = [(i, base + datetime.timedelta(minutes=(i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "record_id long, submitted_at timestamp").repartition(5)
    got = number_rows(df, ["submitted_at", "record_id"], "n", partitions=4).collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [r["record_id"] for r in sorted(got, key=lambda r: r["n"])] == [r[0] for r in expected]
    assert sorted(r["n"] for r in got) == list(range(1, 201))


def test_publish_keeps_previous_version_readable(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    publish(spark.range(3), root, "t")
    publish(spark.range(5), root, "t")
    assert read_published(spark, root, "t").count() == 5


def test_absence_stream_resumes_without_double_counting(spark):
    # Made-up absence events: one exact copy and one double entry under two ids.
    land = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    schema = ("event_id long, student_id long, school string, term string, absent_on date, "
              "lesson int, excused boolean, recorded_at timestamp")
    import datetime
    d, ts = datetime.date(2024, 3, 4), datetime.datetime(2024, 3, 5)
    first = [(1, 7, "S", "2024-1", d, 1, None, ts), (1, 7, "S", "2024-1", d, 1, None, ts),
             (2, 7, "S", "2024-1", d, 1, True, ts)]
    second = [(3, 7, "S", "2024-1", d, 2, False, ts)]
    from cohortwise.sources.intake import ABSENCE_EVENT_SCHEMA
    spark.createDataFrame(first, schema).write.parquet(os.path.join(land, "part1"))
    job = AbsenceStream(spark, state)
    run_stream(spark, os.path.join(land, "*"), ABSENCE_EVENT_SCHEMA, state, "absences", job)
    r = job.totals().first()
    assert (r["n_absences"], r["n_excused"]) == (1, 1)
    spark.createDataFrame(second, schema).write.parquet(os.path.join(land, "part2"))
    run_stream(spark, os.path.join(land, "*"), ABSENCE_EVENT_SCHEMA, state, "absences", job)
    run_stream(spark, os.path.join(land, "*"), ABSENCE_EVENT_SCHEMA, state, "absences", job)
    r = job.totals().first()
    assert (r["n_absences"], r["n_excused"]) == (2, 1)
    w = job.weekly().first()
    assert w["week_start"] == datetime.date(2024, 3, 4) and w["n_absences"] == 2
    assert math.isfinite(float(w["n_students"]))


def test_absences_are_kept_once_in_the_log(spark):
    """What an earlier delivery says still counts after a later one, and no state store keeps the keys a second time."""
    import datetime

    from cohortwise.sources.intake import ABSENCE_EVENT_SCHEMA
    land, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    job = AbsenceStream(spark, state)
    day, at = datetime.date(2024, 3, 4), datetime.datetime(2024, 3, 5)
    # Made-up absences: the second delivery repeats one of student 7 without its excuse.
    for part, events in (("part1", [(1, 7, 1, True), (2, 8, 1, False)]), ("part2", [(3, 7, 1, None), (4, 7, 2, None)])):
        rows = [(i, student, "S", "2024-1", day, lesson, excused, at) for i, student, lesson, excused in events]
        spark.createDataFrame(rows, ABSENCE_EVENT_SCHEMA).write.parquet(os.path.join(land, part))
        run_stream(spark, os.path.join(land, "*"), ABSENCE_EVENT_SCHEMA, state, "absences", job)
    totals = {r["student_id"]: (r["n_absences"], r["n_excused"]) for r in job.totals().collect()}
    assert totals == {7: (2, 1), 8: (1, 0)}
    assert not os.path.exists(os.path.join(state, "_checkpoints", "absences", "state"))


def test_rescoring_puts_the_state_together_once(spark):
    from cohortwise.streaming.jobs import rescore_from_events
    seen = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def band(i):
        seen.add(1)
        return i % 4 + 1

    current = spark.range(1, 6, numPartitions=1).select(
        F.col("id").alias("student_id"), F.lit("2024-1").alias("term"), F.col("id").alias("record_id"), band(F.col("id").cast("int")).alias("studytime"))
    grades = current.select("student_id", "term", F.explode(F.array(*map(F.lit, (1, 2, 3)))).alias("period"), F.lit(12).alias("grade"))
    totals = current.select("student_id", "term", F.lit(3).cast("long").alias("n_absences"))
    assert len(rescore_from_events(current, grades, totals).collect()) == 5
    assert seen.value == 5


def test_republishing_replaces_only_written_partitions(spark):
    root = tempfile.mkdtemp(prefix="publish-parts-")
    first = spark.createDataFrame([("2023-1", 1), ("2023-2", 2)], "term string, v int")
    publish(first, root, "t", partition_by="term")
    publish(spark.createDataFrame([("2023-1", 10)], "term string, v int"), root, "t",
            partition_by="term")
    got = {r["term"]: r["v"] for r in read_published(spark, root, "t", partition_by="term").collect()}
    assert got == {"2023-1": 10, "2023-2": 2}
    only = read_published(spark, root, "t", partition_by="term", values=["2023-2"]).collect()
    assert [r["v"] for r in only] == [2]
