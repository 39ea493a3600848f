"""Tables that jobs write: re-runs, runs that died half-way, and merges by key."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import json_object, json_text
from quarry.plans import activity, feed, ingest, shop, site_test
from quarry.sources.changes import add_versions, merge_versions, read_latest
from quarry.sources.sinks import read_written, write_table
from tests.conftest import data_root
from tests.tables import ts, write_tables

SCHEMA = "k long, v long, day date"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def table(spark, *triples):
    return spark.createDataFrame([(k, v, dt.date(2026, 3, d)) for k, v, d in triples], SCHEMA)


def test_rerun_replaces_table_or_its_days(spark, scratch_dir):
    first, second = table(spark, (1, 1, 1), (2, 1, 2)), table(spark, (3, 2, 2))
    path = f"{scratch_dir}/t"
    assert rows(write_table(first, path, "day")) == rows(first)
    assert rows(write_table(second, path, "day", keep_other_partitions=True)) == rows(table(spark, (1, 1, 1), (3, 2, 2)))
    assert rows(write_table(second, path, "day")) == rows(second)
    # A run that died half-way leaves files but no mark of success.
    first.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/run=9")
    assert rows(read_written(spark, path, second.schema)) == rows(second)
    assert rows(write_table(second.limit(0), path, "day")) == []


def test_same_rows_again_leave_the_folder_as_it_is(spark, scratch_dir):
    path, first = f"{scratch_dir}/t", table(spark, (1, 1, 1), (2, 1, 2), (2, 1, 2))
    for again in (first, first.orderBy(F.desc("k")), first.repartition(3)):
        assert rows(write_table(again, path, "day")) == rows(first)
        assert rows(spark.read.parquet(path).select("k", "v", "day")) == rows(first)
    day = first.where("k = 2")
    assert rows(write_table(day, path, "day", keep_other_partitions=True)) == rows(first)
    assert spark.read.parquet(path).count() == 3
    assert rows(write_table(day.dropDuplicates(), path, "day", keep_other_partitions=True)) == rows(first.dropDuplicates())


@pytest.mark.parametrize("job, tables", [
    (ingest.feed_actions_ingest, ("clean", "quarantine")), (ingest.messages_ingest, ("clean", "quarantine")), (ingest.app_users_ingest, ("clean", "quarantine")),
    (ingest.purchase_lines_ingest, ("clean", "quarantine")), (feed.feed_daily_report, ("",)), (shop.customer_mart, ("",)),
    (activity.daily_slice_etl, ("",)), (activity.metric_anomaly_alerts, ("",)), (activity.audience_sketches, ("",)),
    (site_test.experiment_readout, ("clean_exposures", "sample_ratio_check", "unit_metrics", "readout")), (site_test.experiment_guardrails, ("guardrails",))])
def test_every_job_can_run_twice(spark, scratch_dir, job, tables):
    counts = []
    for _ in range(2):
        job(spark, f"{data_root()}/odd", out_dir=scratch_dir).count()
        counts.append([spark.read.parquet(f"{scratch_dir}/{t}").count() for t in tables])
    assert counts[0] == counts[1]


def test_full_ingest_drops_days_that_left_the_log(spark, scratch_dir):
    def actions(*days):
        return [{"user_id": 1, "post_id": 1, "action": "view", "ts": ts(f"2026-03-0{d} 10:00:00"), "received_at": ts(f"2026-03-0{d} 10:00:00")} for d in days]
    for days in ((1, 2), (2,)):
        data = write_tables(spark, scratch_dir, {"feed_actions": actions(*days)})
        out = ingest.feed_actions_ingest(spark, data, out_dir=f"{scratch_dir}/out")
        assert sorted(r.event_date.day for r in out.collect()) == list(days)


def test_merges_in_any_order_and_again(spark, scratch_dir):
    schema = table(spark).schema
    kept = {"key": "k", "version": "v", "schema": schema}
    first, second = table(spark, *((k, 1, 1) for k in range(50))), table(spark, (1, 2, 2), (2, 0, 2), (3, 4, 4), (3, 3, 3), (None, 9, 9), (60, 1, 1))
    want = sorted([(k, 1, dt.date(2026, 3, 1)) for k in [*range(50), 60] if k not in (1, 3)] + [(1, 2, dt.date(2026, 3, 2)), (3, 4, dt.date(2026, 3, 4))])
    for add in (merge_versions, add_versions):
        for i, order in enumerate(((first, second, first), (second, first, second, second))):
            path = f"{scratch_dir}/{add.__name__}{i}"
            assert rows(read_latest(spark, path, **kept)) == []
            for batch in order:
                add(batch, path, **kept)
            assert rows(read_latest(spark, path, **kept)) == want
    before = spark.read.parquet(f"{scratch_dir}/merge_versions0").count()
    merge_versions(second, f"{scratch_dir}/merge_versions0", **kept)
    assert spark.read.parquet(f"{scratch_dir}/merge_versions0").count() == before, "a batch merged again adds no row"


def test_json_objects(spark):
    # Malformed texts, made up for the test.
    texts = {'{"ref":"a"}': "a", '\n {"ref":"a","x":[1,{"y":null}]} ': "a", '{"ref":1}': None, '{"ref":{"a":"b"}}': None, "{}": None}
    bad = ['{"ref":"a"} x', "{'ref':'a'}", '{"a":NaN}', '{"ref":"a"}]', '{"ref":"a"}}', '{"a":1},{"b":1}', "[1]", '"x"', "", "{bad", None]
    df = spark.createDataFrame([(t,) for t in [*texts, *bad]], "t string")
    got = {r.t: (r.ok, r.ref) for r in df.select("t", json_object("t").isNotNull().alias("ok"), json_text(json_object("t"), "ref").alias("ref")).collect()}
    assert got == {t: (True, ref) for t, ref in texts.items()} | {t: (False, None) for t in bad}
