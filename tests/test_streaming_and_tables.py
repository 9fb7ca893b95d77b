"""Streaming restarts, validation rules, upserts and partition overwrite."""

import datetime as dt
import os
import tempfile
from collections import Counter

from brindle.operators import quality
from brindle.plans import feed as feed_plans
from brindle.plans import ingest
from brindle.sources import tables
from brindle.streaming import registry_feed as feed

UTC = dt.timezone.utc


def registry_rows(spark, rows):
    """Made-up registry rows for the test: (entry_id, snapshot, loaded_at, dog_id, owner_id, breed1)."""
    full = [(e, s, l, d, o, "41-50", 1, b, None, None, None, "2015", "m", "black") for e, s, l, d, o, b in rows]
    schema = ("entry_id long, snapshot_date date, loaded_at timestamp, dog_id long, owner_id long, "
              "owner_age_band string, district int, breed1 string, breed1_mixed string, breed2 string, "
              "breed2_mixed string, birth_year string, dog_sex string, coat_color string")
    return spark.createDataFrame(full, schema)


D19, D20 = dt.date(2019, 3, 7), dt.date(2020, 3, 5)


def t(day, month=3, year=2019):
    return dt.datetime(year, month, day, 8, 0, tzinfo=UTC)


def test_ingest_resumes_without_loss_or_doubles(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, target, cp = (os.path.join(root, p) for p in ("landing", "target", "cp"))
    first = registry_rows(spark, [(1, D19, t(7), 10, 5, "Pudel"), (2, D19, t(8), 11, 5, "Boxer"),
                                  (2, D19, t(8), 11, 5, "Boxer")])
    second = registry_rows(spark, [(2, D19, t(8), 11, 5, "Boxer"), (3, D20, t(6, 3, 2020), 12, None, "Mops"),
                                   (4, D19, t(1, 12, 2019), 13, 6, "Chihuahua")])
    schema = first.schema
    first.write.parquet(os.path.join(landing, "part1"))
    feed.ingest(feed.registry_source(spark, landing + "/*", schema), target, cp)
    assert spark.read.parquet(target).count() == 2
    second.write.parquet(os.path.join(landing, "part2"))
    feed.ingest(feed.registry_source(spark, landing + "/*", schema), target, cp)
    got = sorted(r["entry_id"] for r in spark.read.parquet(target).collect())
    assert got == [1, 2, 3, 4]
    # a re-run with nothing new changes nothing
    feed.ingest(feed.registry_source(spark, landing + "/*", schema), target, cp)
    assert spark.read.parquet(target).count() == 4


def test_running_owner_counts_continue_after_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, path, cp = (os.path.join(root, p) for p in ("landing", "log", "cp"))
    a = registry_rows(spark, [(1, D19, t(7), 10, 5, "Pudel"), (2, D19, t(8), 11, None, "Boxer")])
    b = registry_rows(spark, [(2, D19, t(8), 11, None, "Boxer"), (3, D19, t(9), 12, 5, "Mops")])
    a.write.parquet(os.path.join(landing, "p1"))
    feed.owner_counts(feed.registry_source(spark, landing + "/*", a.schema), path, cp)
    b.write.parquet(os.path.join(landing, "p2"))
    feed.owner_counts(feed.registry_source(spark, landing + "/*", a.schema), path, cp)
    state = {r["owner_id"]: (r["rows"], r["last_loaded_at"]) for r in
             feed.current_state(spark, path, ["owner_id"], ["rows", "last_loaded_at"]).collect()}
    assert state[5][0] == 2 and state[None][0] == 1


def test_late_rows_and_delay(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    rows = registry_rows(spark, [(1, D19, t(7), 10, 5, "Pudel"), (2, D19, dt.datetime(2019, 4, 7, 0, 0, 1, tzinfo=UTC),
                                                                   11, 5, "Boxer"),
                                 (3, D19, dt.datetime(2019, 4, 5, 23, 0, tzinfo=UTC), 12, 5, "Mops")])
    rows.write.parquet(os.path.join(root, "in"))
    feed.late_row_counts(feed.registry_source(spark, os.path.join(root, "in"), rows.schema),
                         os.path.join(root, "log"), os.path.join(root, "cp"))
    r = feed.current_state(spark, os.path.join(root, "log"), ["snapshot_date"],
                           ["on_time_rows", "late_rows", "max_delay_days"]).first()
    assert (r["on_time_rows"], r["late_rows"], r["max_delay_days"]) == (2, 1, 31)


def test_validation_first_failing_rule(spark):
    df = spark.createDataFrame(
        [(1, None, "m", "2015", "A", None, "41-50", D19), (2, 7, "M", "2015", "A", None, None, D19),
         (3, 7, "f", "2020", "A", None, None, D19), (4, 7, "f", " 2015", "A", None, None, D19),
         (5, 7, "f", "2015", None, None, None, D19), (6, 7, "f", "2015", None, "B", "unknown", D19),
         (7, 7, "f", "1990", None, "B", "91-100", D19)],
        "entry_id long, owner_id long, dog_sex string, birth_year string, breed1 string, breed2 string, "
        "owner_age_band string, snapshot_date date")
    got = {r["entry_id"]: r["reason"] for r in quality.tag_rows(df, quality.registry_rules()).collect()}
    assert got == {1: "owner_missing", 2: "sex_invalid", 3: "birth_year_invalid", 4: "birth_year_invalid",
                   5: "breed_missing", 6: "age_band_invalid", 7: None}


def test_upsert_keeps_newest_snapshot_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="current-"), "t")
    first = registry_rows(spark, [(1, D19, t(7), 10, 5, "Pudel"), (2, D20, t(6, 3, 2020), 10, 6, "Pudel")])
    late_old = registry_rows(spark, [(3, D19, t(1, 12, 2020), 10, 7, "Pudel")])
    a = ingest.current_view(ingest.upsert_current(first, path), tables.REGISTRY_COLUMNS).collect()
    b = ingest.current_view(ingest.upsert_current(late_old, path), tables.REGISTRY_COLUMNS).collect()
    c = ingest.current_view(ingest.upsert_current(first, path), tables.REGISTRY_COLUMNS).collect()
    assert a[0]["entry_id"] == 2 and a[0]["snapshots"] == 2 and a[0]["first_snapshot"] == D19
    assert b == a == c


def test_export_rerun_replaces_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "t")
    df = registry_rows(spark, [(1, D19, t(7), 10, 5, "Pudel"), (1, D19, t(7), 10, 5, "Pudel"),
                               (2, D20, t(6, 3, 2020), 11, 6, "Boxer")])
    first = sorted(tuple(r) for r in ingest.export_by_snapshot(df, path).collect())
    again = sorted(tuple(r) for r in ingest.export_by_snapshot(df, path).collect())
    assert first == again and [r[1] for r in first] == [1, 1]
    assert spark.read.parquet(path).count() == 2


def test_export_rerun_drops_partitions_that_are_gone(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "t")
    df = registry_rows(spark, [(1, D19, t(7), 10, 5, "Pudel"), (2, D20, t(6, 3, 2020), 11, 6, "Boxer")])
    assert ingest.export_by_snapshot(df, path).count() == 2
    report = ingest.export_by_snapshot(df.where("entry_id = 2"), path).collect()
    assert [r["snapshot_date"] for r in report] == [D20]
    assert [r["entry_id"] for r in spark.read.parquet(path).collect()] == [2]


def test_older_rows_in_a_later_run_are_not_lost(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    newer = registry_rows(spark, [(1, D20, t(7, 3, 2022), 10, 5, "Pudel"), (2, D20, t(8, 3, 2022), 11, 5, "Boxer")])
    older = registry_rows(spark, [(3, D19, t(7), 12, 5, "Mops"), (4, D19, t(8), 13, 6, "Mops"), (1, D20, t(7, 3, 2022), 10, 5, "Pudel")])
    for name, part in (("a", newer), ("b", older)):
        part.write.parquet(os.path.join(landing, name))
        stream = feed.registry_source(spark, landing + "/*", newer.schema)
        feed.ingest(stream, os.path.join(root, "table"), os.path.join(root, "cp"))
        feed.owner_counts(stream, os.path.join(root, "log"), os.path.join(root, "cp-counts"))
    assert sorted(r["entry_id"] for r in spark.read.parquet(os.path.join(root, "table")).collect()) == [1, 2, 3, 4]
    state = feed.current_state(spark, os.path.join(root, "log"), ["owner_id"], ["rows", "last_loaded_at"]).collect()
    assert {r["owner_id"]: r["rows"] for r in state} == {5: 3, 6: 1}


def test_streams_read_a_table_of_many_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="files-")
    tables.registry(spark, sf0001).repartition(3).write.parquet(tables.table_path(folder, "dog_registry"))
    for job in (feed_plans.incremental_ingest, feed_plans.stream_owner_counts, feed_plans.stream_pure_breed_shares,
                feed_plans.stream_late_rows, feed_plans.stream_windowed_counts):
        one, many = (Counter(map(tuple, job(spark, d).collect())) for d in (sf0001, folder))
        assert one == many and one


def test_watermark_drops_rows_after_their_window_closed(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    early = registry_rows(spark, [(1, D19, t(7), 10, 5, "Pudel"), (2, D19, t(8), 11, 5, "Boxer")])
    newer = registry_rows(spark, [(3, D20, t(5, 3, 2020), 12, 5, "Mops"), (4, D20, t(6, 3, 2020), 13, 5, "Mops")])
    newest = registry_rows(spark, [(6, D20, t(7, 5, 2020), 15, 5, "Mops")])
    too_late = registry_rows(spark, [(5, D19, t(8), 14, 5, "Pudel")])
    # Chained stateful steps filter late rows against the previous batch's
    # watermark, so the late row comes two batches after the newer arrivals.
    for i, part in enumerate((early, newer, newest, too_late, newest)):
        part.coalesce(1).write.parquet(os.path.join(landing, f"batch_{i}"))
    stream = feed.registry_source(spark, landing + "/*", early.schema, max_files_per_trigger=1)
    target = os.path.join(root, "out")
    feed.windowed_snapshot_counts(stream, target, os.path.join(root, "cp"))
    per = Counter()
    for r in spark.read.parquet(target).collect():
        per[r["snapshot_date"]] += r["rows"]
    assert per == {D19: 2, D20: 2}
