"""Shards along the Hilbert curve: the curve's own laws, equal counts and what readers can skip."""

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchboard.llm import hilbert_shards, queries


@pytest.mark.parametrize("dimensions,bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_single_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert_shards.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def _assert_even(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    counts = [len(slots[s]) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(counts) - min(counts) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_odd_rows_are_dealt_evenly(spark, documents):
    rows = documents.selectExpr("*", "'mine' AS shard", "DATE'2026-01-01' + CAST(doc_id AS int) AS day").unionByName(
        documents.selectExpr("*", "'mine' AS shard", "CAST(NULL AS date) AS day"))
    placed = hilbert_shards.sharded(rows, ["lang", "source", "doc_id", "day"], 5).collect()
    assert len(placed) == 24
    _assert_even(placed, 5)
    assert hilbert_shards.sharded(rows.limit(0), ["lang", "doc_id"], 5).isEmpty()


def test_readers_can_skip_shards_on_every_column(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "hash(id) % 1000 AS x", "concat('host-', hash(id, 1) % 500) AS y", "IF(id % 3 = 0, 'big', 'other') AS z")
    placed = hilbert_shards.sharded(rows, ["x", "y"], 64)
    hilbert_shards.write_shards(placed, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert stored.count() == 20_000
    for column, value in (("x", 10), ("y", "host-77")):
        spans = stored.groupBy("shard").agg(F.min(column).alias("low"), F.max(column).alias("high"))
        assert spans.where((F.col("low") <= value) & (F.col("high") >= value)).count() <= 20 < spans.count() == 64


def test_query_places_every_document(spark, sf0001):
    rows = queries.document_shards(spark, sf0001).collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    _assert_even(rows, 16)
