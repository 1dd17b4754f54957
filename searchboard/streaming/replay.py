"""Replaying stored broker records through a streaming job, one UTC day per batch.

To rebuild a job's state from an archive, or to reproduce a run, stored
feed records are split by UTC day into a landing folder, in one pass however
many days there are. The job reads the days as a stream: one more day is
released at a time, and the job runs once over each (``availableNow``). Each
run resumes from the job's checkpoint, so every day is one micro-batch and
no record is read twice. The records are not changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchboard.sources.feeds import FEED_RECORD_SCHEMA, day_index, first_day


class DayReplay:
    """Lands stored records under ``landing`` and releases them to a stream one UTC day at a time."""

    def __init__(self, records: DataFrame, landing: str, origin: int | None = None):
        self.records = records
        self.landing = landing
        self.run_folder: str | None = None
        self.split_days: set[int] | None = None
        self.released: list[str] = []
        self.spark = records.sparkSession
        if origin is None:
            origin = self.spark.range(1).select(first_day(records)).first()[0]
        self.origin = origin

    def day_index(self):
        """The record's batch: UTC days since the Monday of the first week."""
        return day_index("msg_ts", F.lit(self.origin))

    def days(self) -> list[int]:
        """All day indexes up to the last day with records; a day without any is an empty batch."""
        last = self.records.agg(F.max(self.day_index())).first()[0]
        return [] if last is None else list(range(last + 1))

    def split(self) -> set[int]:
        """Write all records once, in a folder for each day; returns the days that have records."""
        if self.split_days is None:
            self.records.withColumn("day", self.day_index()).write.partitionBy("day").parquet(f"{self.landing}/days")
            days = self.spark.read.parquet(f"{self.landing}/days").select("day").distinct().collect()
            self.split_days = {r["day"] for r in days}
        return self.split_days

    def land_day(self, day: int) -> None:
        """Let the stream read the records of day ``day``."""
        if day in self.split():
            self.released.append(f"days/day={day}")
        else:
            self.land_nothing()

    def land_nothing(self) -> None:
        """Land a file without records, which makes an empty micro-batch."""
        folder = f"idle/{len(self.released)}"
        empty = self.spark.createDataFrame([], FEED_RECORD_SCHEMA)
        empty.coalesce(1).write.parquet(f"{self.landing}/{folder}")
        self.released.append(folder)

    def stream(self) -> DataFrame:
        """All released records; a job resumed from its checkpoint reads only what it has not read."""
        return self.spark.readStream.schema(FEED_RECORD_SCHEMA).parquet(f"{self.landing}/{{{','.join(self.released)}}}")

    def run(self, days: Iterable[int], run_batch: Callable[[], None]) -> None:
        """Release each day in turn and run the job once after each."""
        for day in days:
            self.land_day(day)
            run_batch()
