"""The trie of all conversation prefixes: which openings conversations share, and what sharing their computation saves.

Every node is a sum over the conversations that pass through it, so all nodes of all
depths are found at once, and long conversations take no more steps than short ones.
Figures of a whole subtree become such sums by giving each node one owner, the first
conversation through it. An owner also owns all further nodes on its way, so one
depth for each conversation says which nodes it has to count. A first pass over the
nodes finds these depths, a second one sums the figures.

Sequences are told apart by 128-bit hashes, one for each turn of a conversation,
each over all turns up to there, so texts are read once and never shuffled. Equal conversations
with neighbouring ids are kept as one row. These rows and the nodes are written to the shared
checkpoint folder. An opening that a third of all conversations share sends one row from each task.

A null role or text counts as empty, and a conversation without turns ends at the root.
Conversations that are equal, or have the same id, each count. Without conversations there is no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchboard.session import run_folder

#: Ids are joined to texts for ranges of so many ids, which are then hashed in order.
IDS_AT_ONCE = 4096
#: For each turn the hash of all turns up to it, and the bytes of their texts.
_PATH = "array<struct<mark: binary, size: bigint>>"
_ENDED = f"number long, mark binary, range long, path {_PATH}, conv_id long, n_convs long, ids string"
_NODE = "mark binary, above binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _marked_path(turns: Column) -> Column:
    def add(path: Column, turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        last = F.get(path, F.size(path) - 1)
        said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
        mark = F.unhex(F.md5(F.concat(F.coalesce(last["mark"], F.lit(b"")), said)))
        return F.array_append(path, F.struct(mark.alias("mark"), (_size(last) + F.octet_length(text)).alias("size")))

    return F.aggregate(F.coalesce(turns, F.array()), F.array().cast(_PATH), add)


def _mark(step: Column) -> Column:
    return F.coalesce(step["mark"], F.lit(b""))


def _size(step: Column) -> Column:
    return F.coalesce(step["size"], F.lit(0).cast("long"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each mark, from rows (mark, ids) in order."""
    mark, digest = None, hashlib.sha256()
    for batch in batches:
        marks, found = [], []
        for own, ids in zip(batch.column("mark").to_pylist(), batch.column("ids").to_pylist()):
            if own == mark:
                digest.update(b",")
            else:
                if mark is not None:
                    marks.append(mark)
                    found.append(digest.hexdigest())
                mark, digest = own, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.record_batch([pa.array(marks, pa.binary()), pa.array(found, pa.string())], ["mark", "ends_sha256"])
    if mark is not None:
        yield pa.record_batch([pa.array([mark], pa.binary()), pa.array([digest.hexdigest()])], ["mark", "ends_sha256"])


def _ended(conversations: DataFrame) -> DataFrame:
    """Numbered rows of equal whole conversations, one for each range of ids."""
    path = F.col("path")
    rows = conversations.select("conv_id", _marked_path(F.col("turns")).alias("path")).withColumn("mark", _mark(F.get(path, F.size(path) - 1)))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ranges = rows.groupBy("mark", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("range")).agg(
        F.any_value("path").alias("path"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ids.alias("ids"))
    return ranges.withColumn("number", F.monotonically_increasing_id())


def _steps(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` for each node on a conversation's way, from the root at depth 0, with the bytes said before the node's own turn."""
    path = F.col("path")

    def step(depth: Column) -> Column:
        own, before = F.get(path, depth - 1), F.get(path, depth - 2)
        above = F.when(depth > 0, _mark(before))
        return F.struct(depth.cast("long").alias("depth"), _mark(own).alias("mark"), above.alias("above"), _size(before).alias("before"))

    # The length is found first, since a path that is still needed later would be copied into each of its steps.
    rows = rows.withColumn("length", F.size(path))
    return rows.select(*columns, "length", F.inline(F.transform(F.sequence(F.lit(0), F.col("length")), step)))


def _owners(ended: DataFrame) -> DataFrame:
    """(number, first, leaf): the depth from which a conversation owns its nodes, and 1 if nothing follows its end.

    Conversations that own no node have no row.
    """
    nodes = _steps(ended, "number").groupBy("mark").agg(
        F.min("number").alias("number"), F.max("depth").alias("depth"), F.max("length").alias("longest"))
    return nodes.groupBy("number").agg(F.min("depth").alias("first"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))


def _summed(ended: DataFrame) -> DataFrame:
    """All nodes with their figures, and the marks of the nodes above them."""
    path, depth, first = F.col("path"), F.col("depth"), F.col("first")
    total = _size(F.get(path, F.size(path) - 1))
    owned = F.when(first.isNull(), 0).otherwise(total - _size(F.get(path, (first - 2).cast("int"))))
    rows = ended.join(_owners(ended), "number", "left").withColumns({"total": total, "owned": owned})
    steps = _steps(rows, "conv_id", "n_convs", "first", "leaf", "total", "owned")
    below = F.col("total") - F.col("before")
    nodes = steps.groupBy("mark").agg(
        F.any_value("above").alias("above"),
        F.max("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(((F.col("length") > depth) & (first <= depth + 1)).cast("long")).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("n_convs") * below - F.least(below, "owned")).alias("saved_tokens"),
    )
    ids = ended.select("mark", "range", "ids").repartition("mark").sortWithinPartitions("mark", "range").select("mark", "ids")
    return nodes.join(ids.mapInArrow(_digests, "mark binary, ends_sha256 string"), "mark", "left")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """All trie nodes of ``conversations`` (conv_id, turns: array of (role, text)).

    Columns: conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (bytes of text that all but one member of each node below could reuse) and ends_sha256
    (of the ids of the members that end there, in order).
    """
    spark = conversations.sparkSession
    folder = run_folder(spark, "prefix-trie")
    _ended(conversations).write.parquet(f"{folder}/ended")
    _summed(spark.read.schema(_ENDED).parquet(f"{folder}/ended")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(_NODE).parquet(f"{folder}/nodes")
    above = nodes.where("n_children > 0").select(F.col("mark").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "above", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
