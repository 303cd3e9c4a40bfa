"""Writers, the keyed panel table, streams and the batched backtest: exact
round trips, replacement semantics and restarts."""

from __future__ import annotations

import datetime
import os

import pandas as pd
from pyspark.sql import functions as F

from backcast.operators.revisions import latest_versions
from backcast.plans import outputs, panel, portfolio, streams
from backcast.plans.backtest import baseline_leaderboard
from backcast.plans.outputs import run_batched
from backcast.sources.panel_table import read_panel_table, upsert
from backcast.sources.schemas import LEADERBOARD_SCHEMA, PANEL_SCHEMA
from backcast.sources.sinks import read_by_key, read_table, write_by_key, write_table
from backcast.streaming.ingest import ingest_panel
from backcast.streaming.upsert import upsert_panel
from conftest import data_dir, make_panel, panel_rows


def _board(spark, rows):
    return spark.createDataFrame(rows, LEADERBOARD_SCHEMA)


def test_write_table_replaces_and_keeps_schema_when_empty(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lb")
    write_table(_board(spark, [("A", "Naive", 1, 1.0, 1.0, 1.0, 1.0, 1.0)]), path, LEADERBOARD_SCHEMA)
    write_table(_board(spark, [("B", "Naive", 1, 2.0, 1.0, 1.0, 1.0, 1.0)]), path, LEADERBOARD_SCHEMA)
    assert [r.merchant_id for r in read_table(spark, path, LEADERBOARD_SCHEMA).collect()] == ["B"]
    write_table(_board(spark, []), path, LEADERBOARD_SCHEMA)
    back = read_table(spark, path, LEADERBOARD_SCHEMA)
    assert back.count() == 0 and back.schema == LEADERBOARD_SCHEMA


def test_write_by_key_replaces_only_rewritten_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "per_key")
    rows = [("A", "Naive", 1, 1.0, 1.0, 1.0, 1.0, 1.0), ("B", "Naive", 1, 2.0, 1.0, 1.0, 1.0, 1.0)]
    write_by_key(_board(spark, rows), path, "merchant_id", LEADERBOARD_SCHEMA)
    write_by_key(_board(spark, [("A", "SMA(3)", 3, 9.0, 1.0, 1.0, 1.0, 1.0)]), path, "merchant_id", LEADERBOARD_SCHEMA)
    got = sorted((r.merchant_id, r.Model) for r in read_by_key(spark, path, "merchant_id", LEADERBOARD_SCHEMA).collect())
    assert got == [("A", "SMA(3)"), ("B", "Naive")]
    assert os.path.isdir(os.path.join(path, "merchant_id=A"))


def test_write_by_key_makes_one_file_per_folder(spark, scratch_dir):
    path = os.path.join(scratch_dir, "per_key")
    rows = [(m, "Naive", 1, v, None, 1.0, 1.0, 1.0) for m in ("A", "B 2") for v in (1.0, 2.0)]
    for _ in range(2):
        write_by_key(_board(spark, rows), path, "merchant_id", LEADERBOARD_SCHEMA)
        assert [len(os.listdir(os.path.join(path, f"merchant_id={m}"))) for m in ("A", "B 2")] == [1, 1]
    back = read_by_key(spark, path, "merchant_id", LEADERBOARD_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=lambda r: (r[0], r[3])) == rows


def test_write_by_key_keeps_unusual_keys_and_replaces_files_of_other_writers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "per_key")
    ids = ["A", "a/b=c%", "1+1 %2B", "..", "Zoë", None]
    earlier = _board(spark, [(m, "Naive", 1, 1.0, 1.0, 1.0, 1.0, 1.0) for m in ["A", "C"]])
    earlier.write.partitionBy("merchant_id").parquet(path)
    for value in (2.0, 3.0):
        rows = [(m, "Naive", 1, value, 1.0, 1.0, 1.0, 1.0) for m in ids]
        write_by_key(_board(spark, rows), path, "merchant_id", LEADERBOARD_SCHEMA)
        got = {(r.merchant_id, r.MAPE) for r in read_by_key(spark, path, "merchant_id", LEADERBOARD_SCHEMA).collect()}
        assert got == {(m, value) for m in ids} | {("C", 1.0)}


def test_read_by_key_discovers_no_partitions(spark, scratch_dir, capsys):
    write_by_key(_board(spark, [("A", "Naive", 1, 1.0, 1.0, 1.0, 1.0, 1.0)]), scratch_dir, "merchant_id", LEADERBOARD_SCHEMA)
    back = read_by_key(spark, scratch_dir, "merchant_id", LEADERBOARD_SCHEMA)
    assert back.schema == LEADERBOARD_SCHEMA
    back.explain()
    scanned = capsys.readouterr().out.split("FileScan parquet [")[1].split("]")[0]
    assert "MAPE" in scanned and "merchant_id" not in scanned


def _version(merchant, day, loaded, revenue):
    return (datetime.date(2021, 3, day), merchant, "EMEA", "Retail", revenue, 1, None, None, None,
            None, None, None, None, loaded)


def test_upsert_latest_wins_and_replays_are_harmless(spark, scratch_dir):
    table = os.path.join(scratch_dir, "panel")
    t1 = datetime.datetime(2021, 4, 2)
    t2 = datetime.datetime(2021, 6, 2)
    first = spark.createDataFrame([_version("A", 1, t2, 5.0)], PANEL_SCHEMA)
    upsert(spark, latest_versions(first), table)
    # an older version arriving late does not replace the newer one
    late = spark.createDataFrame([_version("A", 31, t1, 99.0), _version("B", 1, t1, 1.0)], PANEL_SCHEMA)
    upsert(spark, latest_versions(late), table)
    # merging the same rows again changes nothing
    upsert(spark, latest_versions(late), table)
    # a tie on load time goes to the greater revenue
    tie = spark.createDataFrame([_version("A", 15, t2, 7.0)], PANEL_SCHEMA)
    upsert(spark, latest_versions(tie), table)
    got = {r.merchant_id: r for r in read_panel_table(spark, table).collect()}
    assert got["A"].revenue == 7.0 and got["A"].date == datetime.date(2021, 3, 1)
    assert got["B"].revenue == 1.0
    assert len(got) == 2


def _feed_folder(spark, scratch_dir, rows, parts):
    src = os.path.join(scratch_dir, "feed")
    os.makedirs(src)
    pdf = make_panel(spark, rows).toPandas()
    for i in range(parts):
        chunk = pdf.iloc[i::parts]
        spark.createDataFrame(chunk, PANEL_SCHEMA).coalesce(1).write.parquet(os.path.join(scratch_dir, f"tmp{i}"))
        name = [f for f in os.listdir(os.path.join(scratch_dir, f"tmp{i}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(scratch_dir, f"tmp{i}", name), os.path.join(src, f"merchant_months-{i}.parquet"))
    return src


def _rows():
    # made-up feed: repeated copies, a restated month, a null revenue and an orphan row
    rows = panel_rows("A", [float(i) for i in range(1, 30)])
    rows += panel_rows("A", [float(i) for i in range(1, 30)])
    rows += [r[:4] + (500.0,) + r[5:13] + (r[13] + datetime.timedelta(days=40),) for r in panel_rows("A", [1.0], start=3)]
    rows += panel_rows("B", [2.0, None, 3.0])
    rows += panel_rows(None, [4.0])
    return rows


def test_stream_ingest_restart_keeps_every_valid_row_once(spark, scratch_dir):
    rows = _rows()
    src = _feed_folder(spark, scratch_dir, rows, 4)
    table, quarantine, ck = (os.path.join(scratch_dir, n) for n in ("panel", "quarantine", "ck"))
    ingest_panel(spark, src, table, quarantine, ck, max_files=1)
    # a rerun after completion resumes from the checkpoint and adds nothing
    out = ingest_panel(spark, src, table, quarantine, ck, max_files=1)
    valid = [r for r in rows if r[1] is not None and r[4] is not None]
    assert out.count() == len(valid)
    assert spark.read.parquet(quarantine).count() == len(rows) - len(valid)


def test_stream_upsert_equals_batch_merge(spark, scratch_dir):
    rows = _rows()
    src = _feed_folder(spark, scratch_dir, rows, 3)
    table, ck = os.path.join(scratch_dir, "panel"), os.path.join(scratch_dir, "ck")
    got = upsert_panel(spark, src, table, ck, max_files=1)
    want = latest_versions(make_panel(spark, rows))
    key = ["merchant_id", "date"]
    a = got.orderBy(*key).toPandas()
    b = want.orderBy(*key).toPandas()
    pd.testing.assert_frame_equal(a, b, check_dtype=False)
    assert upsert_panel(spark, src, table, ck, max_files=1).count() == len(b)


def test_batched_backtest_equals_one_shot(spark, scratch_dir):
    rows = []
    for i in range(7):
        rows += panel_rows(f"M{i}", [10.0 + i * t for t in range(30)])
    panel = make_panel(spark, rows)
    target = os.path.join(scratch_dir, "batched")
    first = run_batched(spark, panel, target, batches=3)
    again = run_batched(spark, panel, target, batches=3)
    want = sorted(baseline_leaderboard(panel).collect())
    assert sorted(first.collect()) == want
    assert sorted(again.collect()) == want
    assert first.where(F.col("merchant_id") == "M0").count() == 4


def test_batches_store_only_what_the_baselines_use(spark, scratch_dir):
    panel = make_panel(spark, panel_rows("a", [10.0 + t for t in range(30)]))
    run_batched(spark, panel, scratch_dir, batches=2)
    (run,) = os.listdir(os.path.join(scratch_dir, "pending"))
    stored = spark.read.parquet(os.path.join(scratch_dir, "pending", run))
    assert set(stored.columns) == {"date", "merchant_id", "revenue", "version", "batch"}


def test_batched_backtest_scores_new_and_changed_merchants(spark, scratch_dir):
    def feed(names, factor=1.0):
        rows = [r for n in names for r in panel_rows(n, [factor * (50 + i % 12) for i in range(40)])]
        return make_panel(spark, rows)

    target = os.path.join(scratch_dir, "growing")
    assert run_batched(spark, feed(["a", "b"]), target, batches=2).count() == 8
    later = feed(["a", "c", "d"]).union(feed(["b"], factor=3.0))
    got = run_batched(spark, later, target, batches=2)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, baseline_leaderboard(later).collect()))
    finished = spark.read.parquet(os.path.join(target, "finished"))
    assert finished.where("merchant_id = 'a'").count() == 1


def test_streams_read_a_table_of_part_files(spark, scratch_dir):
    """The same rows as the batch jobs, from one file and from many, also after a restart."""
    folder = os.path.join(scratch_dir, "in")
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "merchant_months.parquet"))
    feed.repartition(4).write.parquet(os.path.join(folder, "merchant_months.parquet"))
    for i, source in enumerate((folder, data_dir("sf0.001"))):
        root = os.path.join(scratch_dir, f"out-{i}")
        valid = panel.scan_panel(spark, source).where("valid")
        first = streams.stream_panel_ingest(spark, source, root + "-a")
        valid = valid.select(*first.columns)
        assert first.count() == valid.count() > 0 and first.exceptAll(valid).count() == 0
        assert streams.stream_panel_ingest(spark, source, root + "-a").count() == valid.count()
        merged = streams.stream_panel_upsert(spark, source, root + "-b")
        latest = panel.merge_panel_revisions(spark, source)
        assert merged.count() == latest.count() and merged.exceptAll(latest).count() == 0


def test_one_merchant_by_exact_id(spark, scratch_dir):
    """An empty id is an id, and no id reaches outside the target folder."""
    assert portfolio.backtest_series(spark, data_dir("sf0.001"), merchant_id="").count() == 0
    path = portfolio.series_path(scratch_dir, "../x/y")
    assert os.path.dirname(os.path.abspath(path)) == os.path.abspath(scratch_dir)


def test_jobs_leave_each_others_tables(spark):
    first = outputs.sink_leaderboard(spark, data_dir("sf0.001"))
    outputs.sink_best_models(spark, data_dir("sf0.001"))
    outputs.sink_series_metrics(spark, data_dir("sf0.001"))
    assert len(first.collect()) > 0
