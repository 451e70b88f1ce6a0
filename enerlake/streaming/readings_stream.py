"""Delivered reading lines consumed as a stream.

Each job is a Structured Streaming query whose micro-batches are applied by
``foreachBatch`` to tables on shared storage. Progress is kept twice: Spark's
checkpoint records which input files each batch id covers, and each job
keeps a commit log of the batch ids whose effect is fully written. A batch
that Spark replays after a restart is skipped when committed, and otherwise
re-applied with writes that overwrite exactly the partitions of that batch,
so no line is lost or applied twice.

* ``UpsertStream``       current reading per key (same rule as the batch job)
* ``DailyTotalsStream``  daily energy per meter, each day emitted once when it
  closes, 72 hours after its local end, as seen by the arrival clock
* ``PowerAlertsStream``  one append-only alert per half-hour whose mean power
  exceeds the subscribed power of the contract in force
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enerlake.functions.localtime import local_date
from enerlake.operators import consumption, contracts
from enerlake.operators.readings import CLEAN_COLUMNS, validate_lines
from enerlake.operators.series import local_midnight
from enerlake.operators.upsert import CommitLog, CuratedReadings

# Declared schemas of the tables the streams write (partition columns last).
CLOCK_SCHEMA = "max_received_us bigint, closed_through date, batch bigint"
DAILY_SCHEMA = "meter_ref string, n bigint, total_wh double, day date"
DROPPED_SCHEMA = "fate string, n_lines bigint, batch bigint"
ALERT_SCHEMA = (
    "meter_ref string, ts timestamp, read_id bigint, avg_kw double, subscribed_kva int, "
    "received_at timestamp, day date, batch bigint"
)


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered lines from Parquet files at ``path`` (folder or glob).

    The schema is taken from the Parquet footers once, when the query is
    defined; new files dropped into the folder are picked up by later
    micro-batches.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_file_glob(base_dir: str, name: str) -> str:
    """Glob matching exactly ``<base_dir>/<name>.parquet``.

    A file stream source lists a folder or a glob; a one-character class
    turns the path of a single table file into a glob.
    """
    return f"{base_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _persisted(batch: DataFrame):
    return batch.persist()


class UpsertStream:
    """Keeps the current reading per (meter_ref, channel, ts) up to date.

    Invalid lines go to the quarantine side output of their batch and never
    change the table. Late lines are never dropped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = CuratedReadings(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        cached = _persisted(batch)
        try:
            self.table.merge(cached, batch_id)
        finally:
            cached.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        return _start(stream, self.process, checkpoint, available_now, processing_time)

    def result(self) -> DataFrame:
        return self.table.read()

    def quarantine(self) -> DataFrame:
        return self.table.read_quarantine()


class DailyTotalsStream:
    """Daily energy per meter; a day is emitted once, when it closes.

    A valid line is admitted when it arrives at most ``close_after`` after
    the end of the local day of its instant. Admitted lines are merged into
    an open-days table (latest arrival wins per key). The arrival clock is
    the largest ``received_at`` seen, less ``allowed_disorder`` for lines the
    stream delivers slightly out of arrival order; every day whose close time
    the clock has passed is summed from the open-days table and written to
    the output, once. Lines that are invalid, admitted too late, or for a day
    already emitted are counted per batch in ``dropped``.

    A run over the input that is there now may read files in any order, so no
    day closes before all of them are read: ``close_days`` is called after the
    run. At the end of the input it closes every day still open.
    """

    def __init__(self, spark: SparkSession, root: str, close_after: timedelta = timedelta(hours=72),
                 allowed_disorder: timedelta = timedelta(hours=6)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.open_days = CuratedReadings(spark, f"{self.root}/open")
        self.log = CommitLog(spark, f"{self.root}/_commits")
        self.clock_path = f"{self.root}/clock"
        self.daily_path = f"{self.root}/daily"
        self.dropped_path = f"{self.root}/dropped"
        self.close_after_us = int(close_after.total_seconds() * 1_000_000)
        self.disorder_us = int(allowed_disorder.total_seconds() * 1_000_000)
        self.close_in_batches = True

    def _close_time(self, day):
        return F.timestamp_micros(F.unix_micros(local_midnight(F.date_add(day, 1))) + F.lit(self.close_after_us))

    def _clock(self):
        """(largest arrival seen, last day emitted) over committed batches."""
        if not self.log.exists(self.clock_path):
            return None, None
        committed = self.log.committed()
        if not committed:
            return None, None
        row = (
            self.spark.read.schema(CLOCK_SCHEMA).parquet(self.clock_path)
            .where(F.col("batch").isin(committed))
            .agg(F.max("max_received_us").alias("m"), F.max("closed_through").alias("c"))
            .first()
        )
        return row["m"], row["c"]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        seen_max, closed_before = self._clock()
        # Kept with their fate: a filter on it would otherwise reach the raw lines and type each of them many times.
        lines = _persisted(self._with_fate(batch, closed_before))
        try:
            self._apply(lines, batch_id, seen_max, closed_before)
        finally:
            lines.unpersist()

    def _with_fate(self, batch: DataFrame, closed_before) -> DataFrame:
        """Typed lines with why they are dropped, null for admitted ones."""
        lines = validate_lines(batch).withColumn("day", local_date("ts")).withColumn("closes", self._close_time(F.col("day")))
        already_closed = F.lit(False) if closed_before is None else (F.col("day") <= F.lit(closed_before))
        fate = (
            F.when(F.col("reason").isNotNull(), F.lit("invalid"))
            .when(~(F.col("received_at") <= F.col("closes")), F.lit("late"))
            .when(already_closed, F.lit("after_close"))
        )
        return lines.select(*CLEAN_COLUMNS, fate.alias("fate"))

    def _apply(self, lines: DataFrame, batch_id: int, seen_max, closed_before) -> None:
        (
            lines.where(F.col("fate").isNotNull())
            .groupBy("fate").agg(F.count(F.lit(1)).alias("n_lines"))
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(self.dropped_path)
        )
        admitted = lines.where(F.col("fate").isNull()).select(*CLEAN_COLUMNS)
        self.open_days.merge_valid(admitted, batch_id)

        batch_max = lines.agg(F.max(F.unix_micros("received_at")).alias("m")).first()["m"]
        known = [v for v in (seen_max, batch_max) if v is not None]
        clock = max(known) if known else None
        closed_through = self._close_until(clock, closed_before) if self.close_in_batches else closed_before
        self._write_clock(clock, closed_through, batch_id)
        self.log.commit(batch_id)

    def _close_until(self, clock, closed_before, last_day=None):
        """Emit the days up to ``last_day``, by default those whose close time the arrival clock has passed; the last day emitted."""
        if last_day is None and clock is not None:
            horizon = F.timestamp_micros(F.lit(clock - self.disorder_us - self.close_after_us))
            last_day = self.spark.range(1).select(F.date_sub(local_date(horizon), 1).alias("d")).first()["d"]
        if last_day is None or closed_before is not None and last_day <= closed_before:
            return closed_before
        self._emit(closed_before + timedelta(days=1) if closed_before is not None else None, last_day)
        return last_day

    def _write_clock(self, clock, closed_through, batch_id: int) -> None:
        (
            self.spark.createDataFrame([(clock, closed_through)], "max_received_us bigint, closed_through date")
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(self.clock_path)
        )

    def close_days(self, end_of_input: bool = False) -> None:
        """Emit the days that can close after a run; at the end of the input, all that are open.

        A call that was stopped can be repeated: it writes the same days again.
        """
        last = self.log.last()
        if last is None or not self.open_days._exists(self.open_days.table_path):
            return
        clock, closed_before = self._clock()
        newest = self.open_days._days(self.open_days.table_path).agg(F.max("day").alias("d")).first()["d"] if end_of_input else None
        if not end_of_input or newest is not None:
            self._write_clock(clock, self._close_until(clock, closed_before, newest), last)

    def _emit(self, first_day, last_day) -> None:
        if not self.open_days._exists(self.open_days.table_path):
            return
        rows = self.open_days._days(self.open_days.table_path)
        cond = F.col("day") <= F.lit(last_day)
        if first_day is not None:
            cond = cond & (F.col("day") >= F.lit(first_day))
        closing = rows.where(cond).select(*CLEAN_COLUMNS)
        (
            consumption.daily_energy(closing)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day").parquet(self.daily_path)
        )

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        self.close_in_batches = not available_now
        return _start(stream, self.process, checkpoint, available_now, processing_time)

    def result(self) -> DataFrame:
        if not self.log.exists(self.daily_path):
            return self.spark.createDataFrame([], "meter_ref string, day date, n bigint, total_wh double")
        return self.spark.read.schema(DAILY_SCHEMA).parquet(self.daily_path).select("meter_ref", "day", "n", "total_wh")

    def dropped(self) -> DataFrame:
        """Dropped lines per batch and reason (invalid, late, after_close)."""
        return self.spark.read.schema(DROPPED_SCHEMA).parquet(self.dropped_path)


class PowerAlertsStream:
    """Append-only alerts for half-hours above the subscribed power.

    Each batch joins its valid whole-meter lines to the static contract
    versions, keeps per (meter, instant) the exceeding line that arrived
    first, and appends the instants not alerted before. Alerts are stored
    partitioned by local day and batch: the check against earlier alerts
    reads only the batch's days, and a replayed batch overwrites only its own
    partitions.
    """

    def __init__(self, spark: SparkSession, root: str, versions: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = versions
        self.log = CommitLog(spark, f"{self.root}/_commits")
        self.alerts_path = f"{self.root}/alerts"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        # Typed lines are kept, not raw ones: the filter on validity would otherwise type each line many times.
        typed = _persisted(validate_lines(batch.where(F.col("channel") == F.lit(consumption.WHOLE_METER_CHANNEL)))
                           .select("meter_ref", "ts", "read_id", "value_wh", "received_at", "reason"))
        try:
            self._apply(typed, batch_id)
        finally:
            typed.unpersist()

    def _apply(self, typed: DataFrame, batch_id: int) -> None:
        valid = typed.where(F.col("reason").isNull())
        lines = valid.select("meter_ref", "ts", "read_id", "value_wh", "received_at", local_date("ts").alias("day"))
        covered = contracts.attach_contract(lines, self.versions)
        avg_kw = F.col("value_wh") * F.lit(2.0) / F.lit(1000.0)
        exceeding = covered.where(avg_kw > F.col("subscribed_kva")).withColumn("avg_kw", avg_kw)
        first = exceeding.groupBy("meter_ref", "ts", "day").agg(
            F.min(F.struct("received_at", "read_id", "avg_kw", "subscribed_kva")).alias("f")
        ).select("meter_ref", "ts", "day", "f.read_id", "f.avg_kw", "f.subscribed_kva", "f.received_at")
        if self.log.exists(self.alerts_path):
            earlier = (
                self.spark.read.schema(ALERT_SCHEMA).parquet(self.alerts_path)
                .where(F.col("batch") < F.lit(batch_id))
                .join(first.select("day").distinct(), "day", "left_semi")
                .select("meter_ref", "ts")
            )
            first = first.join(earlier, ["meter_ref", "ts"], "left_anti")
        (
            first.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch").parquet(self.alerts_path)
        )
        self.log.commit(batch_id)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        return _start(stream, self.process, checkpoint, available_now, processing_time)

    def result(self) -> DataFrame:
        if not self.log.exists(self.alerts_path):
            return self.spark.createDataFrame(
                [], "meter_ref string, ts timestamp, read_id bigint, avg_kw double, subscribed_kva int, received_at timestamp"
            )
        return self.spark.read.schema(ALERT_SCHEMA).parquet(self.alerts_path).select(
            "meter_ref", "ts", "read_id", "avg_kw", "subscribed_kva", "received_at"
        )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

