"""Packing texts into training sequences of equal length, by best fit under conflicts.

No two texts of one source, and no two of one duplicate cluster, share a
sequence, so each sequence mixes sources and repeats nothing. Texts are placed
from long to short. Open sequences are ordered by the room they have left and
carry bitmaps of their sources and clusters. The search starts at the tightest
one with enough room and goes on to the next larger until one has no conflict;
if none has, a new sequence begins.

Texts are dealt to shards of about ``SHARD_ROWS`` by a hash of their ids, and
each shard is packed by one task, so memory is bounded and a common source is
spread evenly. Where the texts are stored in training order, a shard is a
stretch of ``STRETCH_ROWS`` texts in a row instead, and sequences are numbered
by the mean place of their texts, so that reading them by number keeps the order
to within a stretch. A text longer than a sequence is cut into full pieces, each a
sequence of its own, and a rest that is packed. Sizes are words. A null or blank
text has one piece without a sequence. A null source or cluster conflicts with
nothing. Equal tables give equal packings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchboard.llm.curriculum import word_count
from searchboard.llm.jaccard_join import row_key

SEQUENCE_WORDS = 2048
SHARD_ROWS = 20_000
STRETCH_ROWS = 2_000


class OpenSequences:
    """Sequences by the room they have left; each room maps bitmaps to the sequences that carry them."""

    def __init__(self) -> None:
        self.rooms: dict[int, dict[int, list[int]]] = {}
        #: Bit r is set while some sequence has r words of room.
        self.some = 0

    def add(self, room: int, marks: int, name: int) -> None:
        self.rooms.setdefault(room, {}).setdefault(marks, []).append(name)
        self.some |= 1 << room

    def take(self, size: int, marks: int) -> tuple[int, int, int] | None:
        """Remove and return (room, marks, name) of the tightest compatible sequence."""
        larger = self.some >> size
        room = size
        while larger:
            step = (larger & -larger).bit_length()
            room, larger = room + step - 1, larger >> step
            for held, names in self.rooms[room].items():
                if not held & marks:
                    name = names.pop()
                    if not names:
                        del self.rooms[room][held]
                        if not self.rooms[room]:
                            del self.rooms[room]
                            self.some ^= 1 << room
                    return room, held, name
            room += 1
        return None


def packed_shard(sizes: np.ndarray, marks: list[int], capacity: int) -> np.ndarray:
    """The sequence number of each text, given from long to short with bitmaps of what it conflicts with."""
    open_ones, out, count = OpenSequences(), np.zeros(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        found = open_ones.take(size, marks[i])
        if found is None:
            found = (capacity, 0, count)
            count += 1
        room, held, name = found
        out[i] = name
        if room > size:
            open_ones.add(room - size, held | marks[i], name)
    return out


def _bits(values: pd.Series, first: int) -> tuple[list[int], int]:
    """A bit for each value that occurs more than once, from bit ``first`` on, and the next free bit."""
    codes, names = pd.factorize(values)
    often = np.bincount(codes[codes >= 0], minlength=len(names)) > 1
    place = np.cumsum(often) - 1 + first
    return [1 << int(place[c]) if c >= 0 and often[c] else 0 for c in codes], first + int(often.sum())


def _packer(capacity: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_words", "doc_id", "place", "piece"], ascending=[False, True, True, True], ignore_index=True)
        full, some = int((rows["n_words"] == capacity).sum()), int((rows["n_words"] > 0).sum())
        sources, free = _bits(rows["source"][full:some], 0)
        clusters, _ = _bits(rows["cluster"][full:some], free)
        rest = packed_shard(rows["n_words"].to_numpy()[full:some], [a | b for a, b in zip(sources, clusters)], capacity)
        number = np.concatenate((np.arange(full), rest + full))
        middle = np.bincount(number, weights=rows["place"][:some]) / np.bincount(number)
        number = np.argsort(np.argsort(middle, kind="stable"))[number]
        sequence = pd.array((rows["shard"].to_numpy(np.int64)[:some] << 32) + number, "Int64")
        # Blank texts come last and have no sequence.
        return rows[["doc_id", "piece", "first_word", "n_words"]].assign(sequence_id=pd.array([*sequence, *[pd.NA] * (len(rows) - some)], "Int64"))

    return run


def _stored_places(documents: DataFrame) -> tuple[Column, DataFrame]:
    """The name of a row's file, and (file, start): how many rows stand in the files before it. One row per file is collected."""
    name = F.col("_metadata.file_name")
    counts = documents.select(name.alias("file")).groupBy("file").count().collect()
    starts, start = [], 0
    for file, n in sorted(counts, key=lambda r: (len(r[0]), r[0])):
        starts.append((file, start))
        start += n
    return name, documents.sparkSession.createDataFrame(starts, "file string, start long")


def packed(documents: DataFrame, clusters: DataFrame | None = None, capacity: int = SEQUENCE_WORDS, in_order: bool = False) -> DataFrame:
    """(doc_id, piece, first_word, n_words, sequence_id) of all pieces of all ``documents`` (doc_id, text, source).

    ``clusters``, a result of ``near_duplicate_classes`` over all ``row_key``s, names duplicate clusters and sizes; by default texts that are equal but for case are one cluster.
    ``in_order`` says that ``documents`` are read from files that Spark wrote in training order.
    """
    if clusters is None:
        columns = ["doc_id", "source", F.xxhash64(F.lower("text")).alias("cluster"), word_count(F.col("text")).alias("size")]
    else:
        columns = ["doc_id", "source", row_key().alias("key"), F.xxhash64("text").alias("text_mark")]
    if in_order:
        file, starts = _stored_places(documents)
        sized = documents.select(*columns, file.alias("file"), F.col("_metadata.row_index").alias("row_index")).join(F.broadcast(starts), "file")
        sized = sized.withColumn("place", F.col("start") + F.col("row_index")).withColumn("shard", F.floor(F.col("place") / STRETCH_ROWS).cast("int"))
    else:
        shards = documents.count() // SHARD_ROWS + 1
        sized = documents.select(*columns, F.lit(0).cast("long").alias("place"), F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"))
    if clusters is not None:
        # Joined by hashes, so that no text is shuffled or counted again.
        named = clusters.groupBy(F.col("doc_id").alias("key"), "text_mark").agg(F.min("component_id").alias("cluster"), F.min("n_words").alias("size"))
        sized = sized.join(named, ["key", "text_mark"])
    pieces = sized.withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((F.greatest("size", F.lit(1)) - 1) / capacity).cast("int"))))
    pieces = pieces.withColumn("first_word", F.col("piece").cast("long") * capacity)
    pieces = pieces.withColumn("n_words", F.least(F.col("size") - F.col("first_word"), F.lit(capacity)))
    columns = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, first_word long, n_words long, sequence_id long"
    return pieces.groupBy("shard").applyInPandas(_packer(capacity), columns)
