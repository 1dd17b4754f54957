"""Sinks applied once and again leave the same table; idle batches change nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from searchboard.operators import topics
from searchboard.plans import jobs
from searchboard.sinks import tables as sinks
from searchboard.sources.feeds import FEED_RECORD_SCHEMA
from searchboard.streaming import running


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="searchboard-test-")


def _table(spark, rows, schema="topic string, times bigint"):
    return spark.createDataFrame(rows, schema)


def _rows(spark, path, cols=("topic", "times")):
    return sorted(tuple(r) for r in sinks.stored_rows(spark, path).select(*cols).collect())


def test_overwrite_replaces_and_repeats(spark, folder):
    path = f"{folder}/leaders"
    sinks.store_rows(_table(spark, [("a", 2), ("b", 1)]), path)
    batch = _table(spark, [("b", 3), ("a", 2)])
    for _ in range(2):
        assert sinks.overwrite_table(batch, path)
        assert _rows(spark, path) == [("a", 2), ("b", 3)]


def test_overwrite_skips_empty_batch(spark, folder):
    path = f"{folder}/leaders"
    sinks.store_rows(_table(spark, [("a", 2), ("b", 1)]), path)
    assert not sinks.overwrite_table(_table(spark, []), path)
    assert _rows(spark, path) == [("a", 2), ("b", 1)]


def test_overwrite_from_a_read_of_itself_keeps_rows(spark, folder):
    path = f"{folder}/leaders"
    sinks.store_rows(_table(spark, [("a", 2), ("b", 1)]), path)
    doubled = sinks.stored_rows(spark, path).withColumn("times", F.col("times") * 2)
    sinks.overwrite_table(doubled, path)
    assert _rows(spark, path) == [("a", 4), ("b", 2)]


def test_overwrite_keeps_the_table_definition(spark, folder):
    path = f"{folder}/leaders"
    sinks.store_rows(spark.createDataFrame([("a", 2)], "topic string, times int"), path)
    sinks.overwrite_table(_table(spark, [("b", 3)]), path)
    assert sinks.stored_rows(spark, path).schema.simpleString() == "struct<topic:string,times:int>"


def test_snapshot_append_replaces_a_replayed_batch(spark, folder):
    path = f"{folder}/snapshots"
    hours = "hour string, times bigint"
    sinks.append_snapshot(_table(spark, [("00", 1)], hours), path, 0)
    for _ in range(2):
        sinks.append_snapshot(_table(spark, [("00", 1), ("01", 5)], hours), path, 1)
    assert not sinks.append_snapshot(_table(spark, [], hours), path, 2)
    got = sorted(tuple(r) for r in sinks.read_snapshots(spark, path, "hour string, times bigint").select("batch_id", "hour", "times").collect())
    assert got == [(0, "00", 1), (1, "00", 1), (1, "01", 5)]


def test_upsert_updates_inserts_and_leaves_the_rest(spark, folder):
    path = f"{folder}/hours"
    hours = "hour string, times bigint"
    sinks.store_rows(_table(spark, [("00", 1), ("01", 2), ("01", None), (None, 7)], hours), path)
    batch = _table(spark, [("01", 5), ("02", 3)], hours)
    for _ in range(2):
        sinks.upsert_hours(batch, path)
        got = sorted(sinks.stored_rows(spark, path).collect(), key=lambda r: (r[0] is None, r[0] or "", r[1] or 0))
        assert [tuple(r) for r in got] == [("00", 1), ("01", 5), ("01", 5), ("02", 3), (None, 7)]


def test_set_add_is_idempotent(spark, folder):
    path = f"{folder}/set"
    sinks.import_topic_set(spark.createDataFrame([("a",), ("b",)], "topic string"), path)
    batch = spark.createDataFrame([("b",), ("c",), (None,)], "topic string")
    assert sinks.add_to_topic_set(batch, path, 0) == 1
    assert sinks.add_to_topic_set(batch, path, 0) == 0
    assert sorted(r[0] for r in spark.read.parquet(path).select("topic").collect()) == ["a", "b", "c"]


def test_slot_state_survives_a_replayed_batch(spark, folder):
    state = sinks.SlotState(f"{folder}/state")
    schema = _table(spark, []).schema
    prev, slot = state.previous(spark, 0, schema)
    state.write(_table(spark, [("a", 1)]), 0, slot)
    prev, slot = state.previous(spark, 2, schema)
    state.write(_table(spark, [("a", 5)]), 2, slot)
    # Batch 2 again: it must start from batch 0's table, not its own first attempt.
    prev, slot = state.previous(spark, 2, schema)
    assert [tuple(r) for r in prev.collect()] == [("a", 1)]


def _records(spark, topics_in_batch, start_id):
    rows = []
    for i, topic in enumerate(topics_in_batch):
        line = f"00:00:00\tu\t{topic}\t1\t1\tx".encode()
        rows.append((start_id + i, "search_log", 0, start_id + i, None, None, line))
    df = spark.createDataFrame(rows, FEED_RECORD_SCHEMA)
    return df.withColumn("msg_ts", F.timestamp_seconds(F.lit(1_700_000_000)))


def test_running_totals_resume_and_emit_changed_keys(spark, folder):
    """Made-up batches of single-letter topics, stopped after batch 1 and resumed."""
    landing, changes, ckpt = f"{folder}/landing", f"{folder}/changes", f"{folder}/ckpt"
    batches = [["a", "a", "b"], ["b", "b", "c"], ["c", "c", "c", "a"]]
    emitted, boards = [], []
    next_id = 0
    for batch in batches:
        _records(spark, batch, next_id).write.mode("append").parquet(landing)
        next_id += len(batch)
        stream = spark.readStream.schema(FEED_RECORD_SCHEMA).parquet(landing)
        totals = running.running_topic_totals(running.stream_lines(stream))

        def keep(df, batch_id):
            emitted.append(sorted((r["topic"], r["times"]) for r in df.collect()))
            sinks.append_changes(df, changes, batch_id)

        q = (
            totals.writeStream.outputMode("update")
            .option("checkpointLocation", ckpt)
            .foreachBatch(jobs.each_batch(keep))
            .trigger(availableNow=True)
            .start()
        )
        jobs.await_all([q])
        current = sinks.latest_totals(spark, changes, ["topic"])
        boards.append([(r["topic"], r["times"]) for r in topics.top_topics(current, 2).collect()])
    assert emitted == [[("a", 2), ("b", 1)], [("b", 3), ("c", 1)], [("a", 3), ("c", 4)]]
    assert boards == [[("a", 2), ("b", 1)], [("b", 3), ("a", 2)], [("c", 4), ("a", 3)]]
    final = sorted(tuple(r) for r in sinks.latest_totals(spark, changes, ["topic"]).collect())
    assert final == [("a", 3), ("b", 3), ("c", 4)]


def test_merge_leaderboard_equals_full_ranking(spark):
    previous = _table(spark, [("a", 5), ("b", 4)])
    changed = _table(spark, [("c", 4), ("b", 6)])
    board = [tuple(r) for r in jobs.merge_leaderboard(changed, previous, 2).collect()]
    assert board == [("b", 6), ("a", 5)]


def test_failed_write_keeps_all_rows(spark, folder):
    path = f"{folder}/hours"
    hours = "hour string, times bigint"
    sinks.store_rows(_table(spark, [("00", 1), ("01", 2)], hours), path)
    batch = _table(spark, [("02", 3)], hours)
    broken = batch.unionByName(_table(spark, [("03", 4)], hours).withColumn("times", F.raise_error(F.lit("made up for the test")).cast("bigint")))
    with pytest.raises(Exception, match="made up for the test"):
        sinks.store_rows(broken, path)
    assert _rows(spark, path, ("hour", "times")) == [("00", 1), ("01", 2)]
    sinks.upsert_hours(batch, path)
    assert _rows(spark, path, ("hour", "times")) == [("00", 1), ("01", 2), ("02", 3)]
