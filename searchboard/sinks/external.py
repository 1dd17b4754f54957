"""Adding topics to a set outside Spark, through a client that the caller supplies."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import batched
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Row

MEMBERS_AT_ONCE = 1000


class SetClient(Protocol):
    """A connection to a set. Adding a member that is there already must change nothing."""

    def add(self, members: list[str]) -> None: ...

    def close(self) -> None: ...


class FolderSet:
    """A set kept as Parquet files in a shared folder, for programs that read such files without Spark.

    Every call adds one file, which appears under its name only when it is
    whole. Members added twice are in two files, so readers take distinct ones.
    """

    def __init__(self, folder: str) -> None:
        self.files, self.folder = fs.FileSystem.from_uri(folder)

    def add(self, members: list[str]) -> None:
        self.files.create_dir(self.folder)
        name = f"{uuid.uuid4().hex}.parquet"
        # Spark's readers leave out files whose names begin with an underscore.
        pq.write_table(pa.table({"topic": pa.array(members, pa.string())}), f"{self.folder}/_{name}", filesystem=self.files)
        self.files.move(f"{self.folder}/_{name}", f"{self.folder}/{name}")

    def close(self) -> None:
        """Nothing stays open between calls."""


def add_members(topics: DataFrame, connect: Callable[[], SetClient]) -> None:
    """Add each distinct non-null ``topic`` to the set that ``connect`` opens.

    Every task with topics opens one connection and closes it, also after an
    error. Errors fail the task, which Spark runs again, or the whole batch,
    which a stream repeats; both only add members once more. ``connect`` is sent to the tasks.
    """
    def send(rows: Iterator[Row]) -> None:
        client = None
        try:
            for some in batched(rows, MEMBERS_AT_ONCE):
                client = client or connect()
                client.add([row["topic"] for row in some])
        finally:
            if client:
                client.close()

    topics.where("topic IS NOT NULL").select("topic").distinct().foreachPartition(send)


def topic_set_writer(connect: Callable[[], SetClient]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that adds the topics of each micro-batch."""
    return lambda batch, batch_id: add_members(batch, connect)
