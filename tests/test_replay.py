"""Replays read the stored records once, and their jobs keep no record ids in memory."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from searchboard.operators import quality
from searchboard.plans import jobs
from searchboard.session import DISK_STATE_STORE, STATE_STORE_CONF
from searchboard.sources.feeds import FEED_RECORD_SCHEMA
from searchboard.streaming.replay import DayReplay

MONDAY = 20514  # 2026-03-02


@pytest.fixture
def records(spark):
    start = datetime.fromisoformat("2026-03-02T12:00:00+00:00")
    # Made-up log lines: two on the first and third day, none on the second.
    rows = [(i, "search_log", 0, i, start + timedelta(days=day), None, bytearray(b"12:00:00\t1\t[a]\t1\t1\tx.test"))
            for i, day in enumerate((0, 0, 2, 2))]
    return spark.createDataFrame(rows, FEED_RECORD_SCHEMA)


def test_days_are_split_in_one_pass(spark, records, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    replay = DayReplay(records.mapInPandas(counted, FEED_RECORD_SCHEMA), f"{tmp_path}/landing", MONDAY)
    batches = []

    def once():
        query = replay.stream().writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint").foreachBatch(
            lambda batch, batch_id: batches.append((batch_id, sorted(r["rec_id"] for r in batch.collect()))))
        jobs.await_all([query.trigger(availableNow=True).start()])

    replay.run([0, 1, 2], once)
    assert batches == [(0, [0, 1]), (1, []), (2, [2, 3])]
    assert read.value == 4


def test_job_state_is_kept_on_disk(spark, records, tmp_path):
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.unset(STATE_STORE_CONF)
    try:
        records.write.parquet(f"{tmp_path}/landing")
        stream = spark.readStream.schema(FEED_RECORD_SCHEMA).parquet(f"{tmp_path}/landing")
        job = jobs.HourUpsertJob(f"{tmp_path}/hours", f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint")
        jobs.await_all(jobs.start_hour_upsert_job(spark, stream, job, {"availableNow": True}))
        assert spark.conf.get(STATE_STORE_CONF, None) is None
    finally:
        spark.conf.set(STATE_STORE_CONF, before)
    for query in ("totals", "quarantine"):
        settings = json.loads(Path(f"{tmp_path}/checkpoint/{query}/offsets/0").read_text().splitlines()[1])["conf"]
        assert settings[STATE_STORE_CONF] == DISK_STATE_STORE


def test_quarantine_of_a_job_applies_only_its_rule(spark):
    lines = spark.createDataFrame([(1, "a"), (2, None), (3, "12:00\t1\tb")], "rec_id bigint, line string")
    rejected = quality.quarantine_for(lines, "topics", once_per=None, keys=("rec_id",))
    assert sorted(map(tuple, rejected.select("rec_id", "job", "reason").collect())) == [(1, "topics", "too_few_fields"), (2, "topics", "null_value")]
    assert "no_colon" not in rejected._jdf.queryExecution().toString()
