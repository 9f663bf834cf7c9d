"""Replays of the topic: its records given to a stream slice by slice, as a live job would have met them.

The records are first split by slice. A replay then lands one slice at a time in the folder that the stream
reads, each once the stream has taken the one before. So a batch holds one slice of any number of files,
whatever times the file system gives them. Landing moves a slice's files and never rewrites them.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwise.schemas import TOPIC_RECORD
from tickwise.sources.store import TableStore
from tickwise.sources.tables import scan_tasks
from tickwise.sources.topic import read_landed_stream

SPLIT, LANDED = "split_topic", "landed_topic"
SPLIT_RECORD = StructType([*TOPIC_RECORD.fields, StructField("slice_no", LongType())])
#: Columns whose values hardly repeat, so that a Parquet dictionary of them would be built in vain.
PLAIN = {f"parquet.enable.dictionary#{name}": "false" for name in ("value", "offset", "timestamp")}
#: Records of a slice for each task that aggregates it.
RECORDS_PER_TASK = 1_000_000


class Replay:
    """Slices of topic records, kept under `root`. `numbered` has each record's slice in `slice_no`; it is
    not read again if an earlier replay with the same root has split it. Each of `tasks` tasks writes its part
    of every slice to one file, so that as many tasks can decode a slice."""

    def __init__(self, numbered: DataFrame, root: str, tasks: int):
        self.store = TableStore(numbered.sparkSession, root)
        if not self.store.committed(SPLIT):
            # A plain overwrite marks the folder as complete, which replacing single partitions does not.
            # Dealt by position in the topic, which is as even as in turn and needs no sort.
            dealt = numbered.select(*SPLIT_RECORD.names).repartition(tasks, "partition", "offset")
            dealt.write.mode("overwrite").options(**PLAIN).partitionBy("slice_no").parquet(self.store.path(SPLIT))
        split = {int(name.removeprefix("slice_no=")) for name in self.store.names(SPLIT)}
        self.numbers = sorted(split | self._begun())

    def _split(self) -> DataFrame:
        """The records of the slices that have not landed."""
        return self.store.read(SPLIT, SPLIT_RECORD)

    def _begun(self) -> set[int]:
        """The slices of which files have landed."""
        return {int(name.partition(".")[0]) for name in self.store.names(LANDED)}

    def _land(self, number: int) -> None:
        # All in one folder, which is quicker to list than one for each slice.
        folder = f"{SPLIT}/slice_no={number}"
        for name in self.store.names(folder):
            self.store.move(f"{folder}/{name}", f"{LANDED}/{number}.{name}")

    def streams(self) -> Iterator[tuple[int, DataFrame]]:
        """Each slice's number, and the landed records as a stream once that slice has landed. Catch up with
        it before taking the next. An interrupted replay goes on with the last slice it had begun."""
        for number in self.numbers[max(len(self._begun()) - 1, 0):]:
            self._land(number)
            yield number, self.landed()

    def landed(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The slices landed so far as one stream."""
        return read_landed_stream(self.store.spark, self.store.path(LANDED), max_files_per_trigger=max_files_per_trigger)

    def all_at_once(self, max_files_per_trigger: int) -> DataFrame:
        """All slices as one stream, in no order. Take it before the first slice lands."""
        return read_landed_stream(self.store.spark, self.store.path(SPLIT), max_files_per_trigger=max_files_per_trigger)

    def state_partitions(self) -> int:
        """How many tasks should aggregate a slice: one for each core, and more only for large slices. Every
        batch runs each of them, however few records it has."""
        largest = self._split().groupBy("slice_no").count().agg(F.max("count")).first()[0] or 0
        wanted = max(self.store.spark.sparkContext.defaultParallelism, largest // RECORDS_PER_TASK)
        return min(wanted, int(self.store.spark.conf.get("spark.sql.shuffle.partitions")))


def replay_by_time(records: DataFrame, root: str, every: str = "1 day") -> Replay:
    """A replay in slices of broker time."""
    numbered = records.withColumn("slice_no", F.unix_seconds(F.window("timestamp", every).start))
    return Replay(numbered, root, scan_tasks(records))
