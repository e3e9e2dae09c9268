"""Versioned tables, tables of all versions of a feed, and restartable streams."""

import datetime as dt
import os
import tempfile

import pytest
from compare import duck, same_rows
from pyspark.sql import functions as F

from tabstat.plans import ingest
from tabstat.plans.payments import current_payments
from tabstat.sources.deliveries import add_deliveries, known_before, known_periods, read_deliveries, version_periods
from tabstat.sources.snapshots import read_latest, write_version
from tabstat.sources.tables import TRANSACTIONS_SCHEMA, table_path
from tabstat.streaming import jobs


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_rewrite_replaces_content(spark):
    loc = os.path.join(_fresh("tbl-"), "t")
    write_version(spark.range(3), loc)
    write_version(spark.range(5, 7), loc)
    assert sorted(r.id for r in read_latest(spark, loc).collect()) == [5, 6]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 1, 2, 0, 2)])
def test_batches_in_any_order_give_the_same_versions(spark, data_dir, order):
    root = f"{data_dir}/odd"
    raw = spark.read.schema(TRANSACTIONS_SCHEMA).parquet(table_path(root, "transactions"))
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=3)
    place = os.path.join(_fresh("versions-"), "payments")
    for i in order:
        add_deliveries(parts[i], place)
    found = read_deliveries(spark, place, TRANSACTIONS_SCHEMA)
    ok, msg = same_rows(version_periods(found).collect(), duck(root).execute(ingest.TRANSACTION_HISTORY_SQL).fetchall())
    assert ok, msg
    ok, msg = same_rows(current_payments(found).collect(), duck(root).execute(ingest.TRANSACTION_UPSERT_SQL).fetchall())
    assert ok, msg


def test_a_stopped_write_is_completed(spark, data_dir):
    raw = spark.read.schema(TRANSACTIONS_SCHEMA).parquet(table_path(f"{data_dir}/sf0.001", "transactions"))
    place = os.path.join(_fresh("versions-"), "payments")
    raw.where("transaction_id % 3 = 0").write.parquet(f"{place}/_temporary/0/received_on=2026-01-02")
    assert read_deliveries(spark, place, TRANSACTIONS_SCHEMA).count() == 0
    add_deliveries(raw.where("transaction_id % 3 = 1"), place)
    add_deliveries(raw, place)
    assert add_deliveries(raw.limit(0), place) == 0
    ok, msg = same_rows(read_deliveries(spark, place, TRANSACTIONS_SCHEMA).collect(), raw.dropDuplicates(["transaction_id", "received_at"]).collect())
    assert ok, msg


def test_versions_of_one_payment(spark):
    at = lambda day: dt.datetime(2026, 1, day) if day else None
    rows = spark.createDataFrame([(1, at(5), "b"), (1, at(3), "a"), (1, at(9), "c"), (2, None, "x"), (2, at(4), "y"), (1, at(3), "a"), (2, None, "x")], "id long, at timestamp_ntz, v string")
    place = os.path.join(_fresh("versions-"), "rows")
    add_deliveries(rows.where("v = 'c' or v = 'x'"), place, "id", "at")
    add_deliveries(rows, place, "id", "at")
    found = read_deliveries(spark, place, rows.schema)
    got = {r.v: (r.version, r.valid_to, r.is_current) for r in version_periods(found, "id", "at").collect()}
    assert got == {"a": (1, at(5), False), "b": (2, at(9), False), "c": (3, None, True), "x": (1, at(4), False), "y": (2, None, True)}
    known = lambda day: sorted(r.v for r in known_before(found, F.lit(at(day)), "id", "at").collect())
    assert (known(3), known(5), known(6), known(10)) == ([], ["a", "y"], ["b", "y"], ["c", "y"])


def test_known_periods_equal_known_before(spark):
    """Made-up versions: one counts from the later of its receipt and its own day, and some are copies."""
    versions = [(1, 3, 3, "a"), (1, 5, 12, "b"), (1, 8, 8, "c"), (1, 8, 8, "c"), (2, 4, 9, "x"), (2, 6, 6, "y")]
    rows = spark.createDataFrame([(i, at, max(at, own), own, v) for i, at, own, v in versions], "id long, at int, since int, own int, v string")
    periods = known_periods(rows, "since", "id", "at").collect()
    assert sorted(r.v for r in periods if r.is_current) == ["c", "y"]
    for day in range(1, 15):
        want = sorted(r.v for r in known_before(rows.where(F.col("own") < day), F.lit(day), "id", "at").collect())
        assert sorted(r.v for r in periods if r.since < day and (r.known_until is None or day <= r.known_until)) == want


def test_delivery_batches_cover_every_row_and_reach_the_scan(spark, data_dir):
    raw = spark.read.schema(TRANSACTIONS_SCHEMA).parquet(table_path(f"{data_dir}/sf0.001", "transactions"))
    batches = ingest.delivery_batches(raw)
    assert len(batches) > 1 and sum(b.count() for b in batches) == raw.count()
    assert "LessThan(received_at," in batches[0]._jdf.queryExecution().executedPlan().toString()
    undated = raw.withColumn("received_at", F.when(F.col("transaction_id") % 5 > 0, F.col("received_at")))
    assert sum(b.count() for b in ingest.delivery_batches(undated)) == raw.count()


def test_stream_resumes_after_stop(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    raw = spark.read.schema(TRANSACTIONS_SCHEMA).parquet(table_path(root, "transactions"))
    feed = _fresh("feed-")
    base = _fresh("stream-")
    chunks = raw.randomSplit([0.25] * 4, seed=11)
    for i, c in enumerate(chunks[:2]):
        c.write.parquet(os.path.join(feed, f"part{i}"))
    pattern = "*.parquet"

    def run():
        return jobs.run_payment_stream(spark, os.path.join(feed, "*"), f"{base}/versions", f"{base}/ck", pattern=pattern, max_files_per_trigger=2)

    run()
    for i, c in enumerate(chunks[2:], start=2):
        c.write.parquet(os.path.join(feed, f"part{i}"))
    current = current_payments(run())
    expected = duck(root).execute(ingest.TRANSACTION_UPSERT_SQL).fetchall()
    ok, msg = same_rows(current.collect(), expected)
    assert ok, msg
    hourly = jobs.hourly_counts(current).collect()
    ok, msg = same_rows(hourly, duck(root).execute(jobs.HOURLY_FRAUD_STREAM_SQL).fetchall())
    assert ok, msg
