"""Log files and broker records as the sources deliver them."""

import datetime as dt
import os
import tempfile

from searchboard.operators import delivery
from searchboard.sources import logs
from searchboard.sources.feeds import kafka_to_feed_records


def test_log_table_cleanup(spark):
    # Made-up collected lines: a file BOM, carriage returns, a repeat and a blank line.
    rows = [
        ("edge-1/search.log.2026-03-02-00", 1, "﻿00:00:01\tu\t[a]\t1\t1\tx\r"),
        ("edge-1/search.log.2026-03-02-00", 1, "﻿00:00:01\tu\t[a]\t1\t1\tx\r"),
        ("edge-1/search.log.2026-03-02-00", 2, "﻿keep\r\r"),
        ("edge-1/search.log.2026-03-02-00", 3, "   "),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r["line"] for r in logs.clean_log_lines(df).collect()}
    assert got == {1: "00:00:01\tu\t[a]\t1\t1\tx", 2: "﻿keep\r", 3: "   "}


def test_log_folder_reader(spark):
    root = tempfile.mkdtemp(prefix="searchboard-logs-")
    os.makedirs(f"{root}/edge-7")
    with open(f"{root}/edge-7/search.log.2026-03-02-05", "wb") as out:
        out.write("﻿05:00:00\tu\t[a]\t1\t1\tx\r\n05:00:01\tu\t[b\rc]\t1\t1\tx\r\n\n".encode())
    df = logs.read_log_folder(spark, root)
    rows = sorted((r["file_name"], r["line"]) for r in df.collect())
    assert rows == [
        ("edge-7/search.log.2026-03-02-05", ""),
        ("edge-7/search.log.2026-03-02-05", "05:00:00\tu\t[a]\t1\t1\tx"),
        ("edge-7/search.log.2026-03-02-05", "05:00:01\tu\t[b\rc]\t1\t1\tx"),
    ]


def test_kafka_columns_map_to_feed_records(spark):
    raw = spark.createDataFrame(
        [(b"k", b"line", "search_log", 2, 10, dt.datetime(2026, 3, 2), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    row = kafka_to_feed_records(raw).first()
    assert (row["feed"], row["part_idx"], row["msg_offset"], row["value"]) == ("search_log", 2, 10, bytearray(b"line"))
    assert row["rec_id"] is not None


def test_late_records_across_offset_blocks(spark):
    # Made-up partitions: a hot one spanning many small offset blocks, with copies.
    base = dt.datetime(2026, 3, 2)
    rows, rec = [], 0
    for part, n in ((0, 40), (1, 5)):
        for off in range(n):
            minutes = off * 3 - (45 if off % 7 == 3 else 0)
            rows.append((rec, "search_log", part, 100 + off, base + dt.timedelta(minutes=minutes)))
            if off % 5 == 0:
                rows.append((rec, "search_log", part, 100 + off, base + dt.timedelta(minutes=minutes)))
            rec += 1
    df = spark.createDataFrame(rows, "rec_id bigint, feed string, part_idx int, msg_offset bigint, msg_ts timestamp")
    got = sorted((r["part_idx"], r["msg_offset"], r["lateness_us"]) for r in delivery.late_records(df, block=4).collect())

    want = []
    distinct = sorted({(p, o, ts) for _, _, p, o, ts in rows})
    for p, o, ts in distinct:
        marks = [t for q, x, t in distinct if q == p and x < o]
        if marks and max(marks) - ts > dt.timedelta(minutes=10):
            want.append((p, o, int((max(marks) - ts).total_seconds() * 1_000_000)))
    assert got == sorted(want) and want
    one_block = sorted((r["part_idx"], r["msg_offset"], r["lateness_us"]) for r in delivery.late_records(df).collect())
    assert one_block == got


def test_backfill_writes_totals_and_quarantine(spark):
    from searchboard.plans import backfill

    # Made-up collected lines: one good, one blank, one too short.
    rows = [
        ("edge-1/search.log.2026-03-02-00", 1, "00:00:01\tu\t[a]\t1\t1\tx"),
        ("edge-1/search.log.2026-03-02-00", 2, ""),
        ("edge-1/search.log.2026-03-02-00", 3, "00:00:02\tu"),
    ]
    lines = logs.clean_log_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    out = tempfile.mkdtemp(prefix="searchboard-backfill-")
    totals = backfill.backfill_topics(lines, f"{out}/totals", f"{out}/quarantine")
    assert [tuple(r) for r in totals.collect()] == [("[a]", 1)]
    rejected = sorted((r["line_no"], r["reason"]) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert rejected == [(2, "too_few_fields"), (3, "too_few_fields")]
    hours = backfill.backfill_hours(lines, f"{out}/h_totals", f"{out}/h_quarantine")
    assert sorted(tuple(r) for r in hours.collect()) == [("00", 1), ("default", 0)]
