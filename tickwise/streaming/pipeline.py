"""The tick pipeline as two streaming queries over one topic.

- The *tick query* decodes every record, appends valid ticks to the tick store and
  quarantines the rest with a reason. It is stateless and runs before any watermark, so
  late and re-sent records are kept and no reject is lost.
- The *metrics query* aggregates valid ticks per symbol and one-minute window under an
  event-time watermark, in update mode. Ticks dated well after the broker had their record would move
  the watermark past all other ticks, so they are left out first; the tick query stores them like any
  other tick and lists them as misdated. Each batch appends the revisions it produced to the
  metric changelog, appends the revisions scoring at least the threshold as anomaly rows,
  and can merge the revisions into a current-metrics table, one row per window.

Each sink writes a batch into its own `batch_id=<n>` folder and overwrites it on retry, so
a batch that Spark re-runs after a failure replaces its output instead of adding to it.
Empty batches write nothing. Every query checkpoints into its own folder; starting the
pipeline again with the same folders resumes where each query stopped.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tickwise.operators import anomalies, contract, metrics, ticks, watchlists, wire
from tickwise.operators.compaction import pick_greatest
from pyspark.sql.types import LongType, StructField, StructType

from tickwise.schemas import ANOMALY, ANOMALY_COLUMNS, ANOMALY_LOG, DECODED_TICK, METRIC_COLUMNS, METRIC_REVISIONS, METRICS, REJECT
from tickwise.functions.timeutil import utc_date
from tickwise.sources.replay import Replay
from tickwise.sources.store import TableStore, ensure_checkpoint_dir

TICKS = "ticks"
REJECTS = "rejects"
MISDATED = "misdated_ticks"
MISDATED_COLUMNS = ("partition", "offset", "symbol", "event_time", "timestamp")
REVISIONS = "metric_revisions"
ANOMALY_REVISIONS = "anomalies"
CURRENT = "current_metrics"
CONTRACT_REJECTS = "contract_rejects"
BATCHES = "metric_batches"
PROGRESS = "batch_id long, watermark_text string, input_rows long, dropped_by_watermark long, windows_in_state long"
IDS_PER_BATCH = 1 << 40


#: With several stateful operators allowed, Spark drops late rows by the watermark of the batch before.
SEVERAL_OPERATORS = "spark.sql.streaming.statefulOperator.allowMultiple"
#: After its last records, Spark runs one more batch to drop the windows that these closed.
CLOSING_BATCH = "spark.sql.streaming.noDataMicroBatches.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Landed files whose ticks a replay stores at once.
FILES_PER_BATCH = 1000


@contextmanager
def _setting(spark: SparkSession, name: str, value: bool | int | str) -> Iterator[None]:
    """A session setting with another value for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(value).lower())
    try:
        yield
    finally:
        spark.conf.set(name, before)


class RejectedRecords(RuntimeError):
    """Raised in strict mode when a batch holds a record that fails validation."""


@dataclass
class PipelineSettings:
    watermark: str = "2 minutes"
    #: How far a tick's time may lie after its record's broker time to count in the metrics.
    ahead: str = "2 minutes"
    #: Drop late ticks by all event times before their batch, not only by those before the last batch.
    newest_watermark: bool = False
    window: str = "1 minute"
    threshold: float = 0.03
    strict: bool = False
    keep_current: bool = True
    run_ticks: bool = True
    run_metrics: bool = True
    #: Partitions of the open windows, fixed by the first start. The session's shuffle partitions unless given.
    state_partitions: int | None = None
    watchlists: DataFrame | None = None
    query_names: dict[str, str] = field(default_factory=lambda: {"ticks": "ticks", "metrics": "metrics"})


def _with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("batch_id", LongType(), True)])


def _non_empty(df: DataFrame) -> bool:
    return not df.isEmpty()


class _Progress(StreamingQueryListener):
    """Keeps what Spark reports of every batch of a query, over one or several runs. The session itself
    keeps only the last reports."""

    def __init__(self, name: str):
        self.name, self.run, self.rows, self.ended = name, None, [], threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run = event.runId
            self.ended.clear()

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if p.name == self.name:
            state = p.stateOperators[0] if p.stateOperators else None
            self.rows.append((p.batchId, p.eventTime.get("watermark"), p.numInputRows,
                              state.numRowsDroppedByWatermark if state else 0, state.numRowsTotal if state else 0))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run:
            self.ended.set()


class TickPipeline:
    """`sink` takes the batches of ticks, rejects, revisions and anomalies: anything with the store's
    `append_batch`. It is the store itself unless given; only that can be read back here."""

    def __init__(self, store: TableStore, checkpoint_root: str, settings: PipelineSettings | None = None, sink=None):
        self.store = store
        self.sink = sink or store
        self.checkpoints = checkpoint_root.rstrip("/")
        self.settings = settings or PipelineSettings()

    # -- batch writers -------------------------------------------------------------------
    def write_tick_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append one batch's valid ticks and quarantine its rejects."""
        decoded = ticks.decode_records(batch, ("partition", "offset", "timestamp"))
        # Only rejects need their text, which can be long.
        decoded = decoded.withColumn("value_text", F.when(F.col("reason").isNotNull(), F.col("value_text"))).persist()
        try:
            if not _non_empty(decoded):
                return
            bad = ticks.rejects(decoded)
            if self.settings.strict and _non_empty(bad):
                first = bad.orderBy("partition", "offset").first()
                raise RejectedRecords(f"record {first.partition}/{first.offset} rejected: {first.reason}")
            good = ticks.valid_ticks(decoded)
            if self.settings.watchlists is not None:
                good = watchlists.restrict(good, self.settings.watchlists)
            self.sink.append_batch(wire.stamp_rows(good, *self._stamp(batch_id)), TICKS, batch_id)
            self.sink.append_batch(bad, REJECTS, batch_id)
            ahead = decoded.where(F.col("reason").isNull() & ~self._dated_in_time()).select(*MISDATED_COLUMNS)
            if _non_empty(ahead):
                self.sink.append_batch(ahead, MISDATED, batch_id)
        finally:
            decoded.unpersist()

    def write_metric_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append one batch of metric revisions and their anomaly rows; merge into current."""
        revised = batch.persist()
        try:
            if not _non_empty(revised):
                return
            self._write_conformed(revised, batch_id)
            if self.settings.keep_current:
                ensure_checkpoint_dir(self.store.spark)
                rows = revised.select(*METRIC_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"),
                                      utc_date("window_start").alias("day"))
                # An update-mode batch holds one revision per window, so it needs no compaction.
                self.store.merge_latest(rows, CURRENT, ["symbol", "window_start"], ["tick_count", "batch_id"], "day",
                                        unique=True)
        finally:
            revised.unpersist()

    def _write_conformed(self, revised: DataFrame, batch_id: int) -> None:
        # Both outputs are held to the stored tables' contract; a row that breaks it (an
        # overflowing deviation, say) is set aside with the rule it broke. Broken rows are
        # counted while the outputs are written, so checking for them costs no extra job.
        stamped = wire.stamp_batch(revised, *self._stamp(batch_id))
        rows = contract.conform(stamped, METRIC_REVISIONS)
        found = contract.conform(anomalies.detect(stamped, self.settings.threshold, ("id", "created_at")), ANOMALY_LOG)
        seen = {}
        for name, conformed in ((REVISIONS, rows), (ANOMALY_REVISIONS, found)):
            watch = Observation(f"{name}_{batch_id}")
            observed = conformed.observe(watch, F.count(F.col("violation")).alias("broken"))
            self.sink.append_batch(contract.holding(observed), name, batch_id)
            seen[name] = watch.get.get("broken", 0)
        broken = [contract.breaking(df).select(F.lit(name).alias("table_name"), "symbol", "violation")
                  for name, df in ((REVISIONS, rows), (ANOMALY_REVISIONS, found)) if seen[name]]
        if broken:
            union = broken[0] if len(broken) == 1 else broken[0].unionByName(broken[1])
            self.sink.append_batch(union, CONTRACT_REJECTS, batch_id)

    @staticmethod
    def _stamp(batch_id: int) -> tuple[int, dt.datetime]:
        """The first id and the load time of a batch's stored rows. Ids rise from batch to batch, and a
        retried batch gives its rows the same ones."""
        return batch_id * IDS_PER_BATCH + 1, dt.datetime.now(dt.timezone.utc)

    def _dated_in_time(self) -> Column:
        """The tick happened before its record, or not much later. Records without a broker time pass."""
        return F.coalesce(F.col("event_time") <= F.col("timestamp") + F.expr(f"INTERVAL {self.settings.ahead}"), F.lit(True))

    # -- queries -------------------------------------------------------------------------
    def metric_revisions(self, records: DataFrame) -> DataFrame:
        decoded = ticks.decode_records(records, ("timestamp",), with_text=False, with_source=False)
        valid = decoded.where(F.col("reason").isNull() & self._dated_in_time()).withWatermark("event_time", self.settings.watermark)
        return metrics.window_metrics(valid, self.settings.window)

    def start(self, records: DataFrame, available_now: bool = True, after_batch: Callable[[], object] | None = None) -> list[StreamingQuery]:
        """Start the tick query and the metrics query over `records`, each unless disabled. A query calls
        `after_batch` when it has stored a batch, before it looks for new records."""
        def then_go_on(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
            def write_and_go_on(batch: DataFrame, batch_id: int) -> None:
                write(batch, batch_id)
                after_batch()
            return write_and_go_on if after_batch else write

        started = []
        if self.settings.run_ticks:
            writer = (records.writeStream.foreachBatch(then_go_on(self.write_tick_batch))
                      .option("checkpointLocation", f"{self.checkpoints}/ticks").queryName(self._name("ticks")))
            started.append(self._trigger(writer, available_now).start())
        if self.settings.run_metrics:
            writer = (self.metric_revisions(records).writeStream.outputMode("update")
                      .foreachBatch(then_go_on(self.write_metric_batch))
                      .option("checkpointLocation", f"{self.checkpoints}/metrics").queryName(self._name("metrics")))
            several = self.store.spark.conf.get(SEVERAL_OPERATORS) == "true" and not self.settings.newest_watermark
            partitions = self.settings.state_partitions or self.store.spark.conf.get(SHUFFLE_PARTITIONS)
            with _setting(self.store.spark, SEVERAL_OPERATORS, several), _setting(self.store.spark, SHUFFLE_PARTITIONS, partitions):
                started.append(self._trigger(writer, available_now).start())
        return started

    def _name(self, kind: str) -> str:
        return f"{self.settings.query_names.get(kind, kind)}_{abs(hash(self.checkpoints)) % 10**8}"

    @staticmethod
    def _trigger(writer, available_now: bool):
        return writer.trigger(availableNow=True) if available_now else writer

    def run(self, records: DataFrame) -> None:
        """Process everything available now and wait; re-raise the first query failure."""
        with self._reported():
            self._follow(records, available_now=True)

    def replay(self, replay: Replay) -> None:
        """Process a replay, one batch for each slice. If both queries run, the metrics query does so, and the
        tick query follows in large batches: what it stores does not depend on them."""
        if not replay.numbers:
            return
        with self._reported():
            if not self.settings.run_metrics:
                self._take_slices(replay)
                return
            partitions = self.settings.state_partitions or replay.state_partitions()
            self._with(run_ticks=False, state_partitions=partitions)._take_slices(replay)
            if self.settings.run_ticks:
                self._with(run_metrics=False)._follow(replay.landed(FILES_PER_BATCH), available_now=True)

    def _with(self, **settings) -> TickPipeline:
        """This pipeline with other settings."""
        return TickPipeline(self.store, self.checkpoints, replace(self.settings, **settings), self.sink)

    def _take_slices(self, replay: Replay) -> None:
        """Give each slice to the one query that is enabled."""
        slices = replay.streams()
        number, records = next(slices)
        # An earlier replay may have taken the first slice, so nothing can wait for its batch.
        with _setting(self.store.spark, CLOSING_BATCH, number == replay.numbers[-1]):
            self._follow(records, available_now=True)
        if next(slices, None):
            # One query takes all others. Each batch lands the next slice while the query does not look for files,
            # so that it never sees half a slice.
            (query,) = self.start(records, available_now=False, after_batch=lambda: next(slices, None))
            try:
                query.processAllAvailable()
            finally:
                query.stop()

    def run_live(self, records: DataFrame) -> None:
        """Process records as they arrive, until any query ends: then stop the others, and raise its
        failure if it failed."""
        with self._reported():
            self._follow(records, available_now=False)

    def _follow(self, records: DataFrame, available_now: bool) -> None:
        queries = self.start(records, available_now)
        going_on = any if available_now else all
        try:
            # Asked once per turn, as a query can end at any moment.
            while going_on(active := [q.isActive for q in queries]) and any(active) and not any(q.exception() for q in queries):
                queries[active.index(True)].awaitTermination(0.2)
            for q in queries:
                if q.exception():
                    raise q.exception()
        finally:
            for q in queries:
                q.stop()

    @contextmanager
    def _reported(self) -> Iterator[None]:
        """Store one row per batch of the metrics query, once all reports of the runs within are in."""
        streams, progress = self.store.spark.streams, _Progress(self._name("metrics"))
        streams.addListener(progress)
        try:
            yield
        finally:
            self._store_progress(progress)
            streams.removeListener(progress)

    def _store_progress(self, progress: _Progress) -> None:
        if progress.run:
            progress.ended.wait(30)
        if progress.rows:
            rows = self.store.spark.createDataFrame(sorted(progress.rows), PROGRESS).coalesce(1)
            self.store.append_batch(rows, BATCHES, progress.rows[0][0])

    def batch_watermarks(self) -> DataFrame:
        """One row per micro-batch of the metrics query, over all runs: batch_id, the event-time
        watermark it used, its input rows, the rows its state operator dropped as late, and the
        windows held in state."""
        reader = self.store.spark.read.schema(PROGRESS).option("recursiveFileLookup", "true")
        rows = reader.parquet(self.store.path(BATCHES)) if self.store.exists(BATCHES) else self.store.read(BATCHES, PROGRESS)
        # Spark reports the epoch until the first watermark exists.
        mark = F.try_to_timestamp("watermark_text")
        return rows.select("batch_id", F.when(F.unix_micros(mark) > 0, mark).alias("watermark"), "input_rows",
                           "dropped_by_watermark", "windows_in_state")

    def open_windows(self) -> DataFrame:
        """The windows that the stopped metrics query still holds open, with their figures so far. Later
        ticks can still change these; all other windows are final."""
        held = self.store.spark.read.format("statestore").load(f"{self.checkpoints}/metrics")
        keys = held.select("key.symbol", F.col("key.window.start").alias("window_start"))
        figures = [c for c in METRIC_COLUMNS if c not in ("symbol", "window_start")]
        latest = pick_greatest(self.revisions().join(keys, ["symbol", "window_start"], "left_semi"), ["symbol", "window_start"], ["batch_id"], figures)
        return latest.select(*METRIC_COLUMNS)

    # -- reading the outputs -------------------------------------------------------------
    def stored_ticks(self) -> DataFrame:
        return self.store.read(TICKS, _with_batch(DECODED_TICK)).select("partition", "offset", "symbol", "price", "volume", "event_time",
                                                   "source")

    def stored_rejects(self) -> DataFrame:
        return self.store.read(REJECTS, _with_batch(REJECT)).select("partition", "offset", "reason", "value_text")

    def revisions(self) -> DataFrame:
        return self.store.read(REVISIONS, _with_batch(METRICS)).select(*METRIC_COLUMNS, "batch_id")

    def anomaly_revisions(self) -> DataFrame:
        return self.store.read(ANOMALY_REVISIONS, _with_batch(ANOMALY)).select(*ANOMALY_COLUMNS, "batch_id")

    def current(self) -> DataFrame:
        return self.store.read(CURRENT, METRICS).select(*METRIC_COLUMNS)

    def late_drops(self, valid_ticks: DataFrame | None = None) -> DataFrame:
        """Windows whose valid ticks outnumber what the metrics stream counted: the
        difference is the ticks dropped because their window had closed under the watermark.
        Every valid tick reaches the tick store, and the latest revision of a window counts
        every tick the aggregation accepted, so the difference is exact. `valid_ticks`
        defaults to the tick store; a batch decode of the same records gives the same rows."""
        source = valid_ticks if valid_ticks is not None else self.stored_ticks()
        stored = (source.groupBy("symbol", F.window("event_time", self.settings.window).alias("w"))
                  .agg(F.count(F.lit(1)).alias("stored_ticks"))
                  .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "stored_ticks"))
        counted = pick_greatest(self.revisions(), ["symbol", "window_start"], ["tick_count"], ["tick_count"])
        both = stored.join(counted.withColumnRenamed("tick_count", "counted_ticks"), ["symbol", "window_start"], "left")
        both = both.withColumn("counted_ticks", F.coalesce("counted_ticks", F.lit(0)).cast("long"))
        return both.withColumn("dropped_ticks", F.col("stored_ticks") - F.col("counted_ticks")).where(
            F.col("dropped_ticks") > 0)

