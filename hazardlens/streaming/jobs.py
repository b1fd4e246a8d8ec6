"""Streaming intake: emergency reports, report status, daily climate and the risk matrix.

Accepted, rejected and late rows go to Parquet file sinks, which are exactly
once through their commit log.  Everything that changes afterwards is a
current table (see ``current``): each micro-batch is merged into it, so it
always holds one row per key, late rows included, and no streaming state has
to be kept or dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardlens.operators import reports, risk
from hazardlens.sources import curate
from hazardlens.sources.tables import SCHEMAS, read_table, table_path
from hazardlens.streaming.current import CurrentTable

LATE_AFTER_DAYS = 7


@dataclass
class StreamFolders:
    """Where one streaming job keeps its checkpoints and sinks."""
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table in ``data_dir`` as an append-only stream (new files are new data).

    A table stored as a folder of Parquet files streams file by file
    (``max_files`` per micro-batch); a single-file table streams as one file.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(data_dir)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _merge_stream(stream: DataFrame, table: CurrentTable, folders: StreamFolders, name: str, after=None) -> None:
    """Merge a stream into a current table, batch by batch; ``after`` runs when a batch has been merged."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        if "batch_id" in table.schema.names:
            batch = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        table.merge(batch, f"{name}-{batch_id}")
        if after is not None:
            after()

    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", folders.path(f"_checkpoint_{name}")))


def emergency_intake(spark: SparkSession, data_dir: str, folders: StreamFolders) -> None:
    """Validate reports as they arrive; accepted and rejected go to separate file sinks."""
    checked = reports.validate_reports(_stream(spark, data_dir, "emergency_reports"))
    for name, cond in (("accepted", F.col("accepted")), ("rejected", ~F.col("accepted"))):
        _run(checked.filter(cond).writeStream.format("parquet")
             .option("checkpointLocation", folders.path(f"_checkpoint_{name}"))
             .option("path", folders.path(name)).outputMode("append"))


def intake_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    schema = reports.validate_reports(spark.createDataFrame([], SCHEMAS["emergency_reports"])).schema
    accepted, rejected = (spark.read.schema(schema).parquet(folders.path(name)) for name in ("accepted", "rejected"))
    return accepted.unionByName(rejected)


STATUS = (
    "report_id bigint, created_at timestamp, "
    "last struct<o: struct<updated_at: timestamp, update_id: bigint>, status: string, updated_at: timestamp>, "
    "notes struct<o: struct<updated_at: timestamp, update_id: bigint>, admin_notes: string>, "
    "status string, admin_notes string, reviewed_at timestamp, updated_at timestamp, bucket int")
STATUS_BUCKETS = 64


def _status_rows(rows: DataFrame) -> DataFrame:
    """One row per report: its last valid update and its last notes decide, in whatever order updates arrive."""
    state = rows.groupBy("report_id", "bucket").agg(*[F.max(c).alias(c) for c in ("created_at", "last", "notes")])
    return state.withColumns({
        "status": F.coalesce("last.status", F.lit("new")), "admin_notes": F.coalesce("notes.admin_notes", F.lit("")),
        "reviewed_at": F.col("last.updated_at"), "updated_at": F.coalesce("last.updated_at", "created_at")})


def _status_table(folders: StreamFolders) -> CurrentTable:
    return CurrentTable(folders.path("state"), StructType.fromDDL(STATUS), "bucket", _status_rows)


def report_status(spark: SparkSession, data_dir: str, accepted: DataFrame, folders: StreamFolders,
                  max_files: int | None = None) -> None:
    """Keep one current row per accepted report from the streams of reports and status updates.

    Updates for unknown reports are rejected.
    """
    def as_state(rows: DataFrame, **columns) -> DataFrame:
        empty = {f.name: F.lit(None).cast(f.dataType) for f in StructType.fromDDL(STATUS)
                 if f.name not in ("report_id", "bucket")}
        return rows.select("report_id", F.pmod(F.xxhash64("report_id"), F.lit(STATUS_BUCKETS)).cast("int").alias("bucket"),
                           *[columns.get(name, value).alias(name) for name, value in empty.items()])

    table, known = _status_table(folders), accepted.select("report_id")
    submitted = reports.validate_reports(_stream(spark, data_dir, "emergency_reports", max_files)).filter("accepted")
    _merge_stream(as_state(submitted, created_at=F.col("created_at")), table, folders, "reports")
    updates = _stream(spark, data_dir, "report_updates", max_files)
    _run(updates.join(known, "report_id", "left_anti").writeStream.format("parquet")
         .option("checkpointLocation", folders.path("_checkpoint_rejected"))
         .option("path", folders.path("rejected")).outputMode("append"))
    order = F.struct("updated_at", "update_id")
    valid = updates.join(known, "report_id", "left_semi").filter(F.col("status").isin(*reports.VALID_STATUSES))
    _merge_stream(as_state(
        valid, last=F.struct(order.alias("o"), "status", "updated_at"),
        notes=F.when(F.col("admin_notes").isNotNull(), F.struct(order.alias("o"), "admin_notes"))), table, folders, "updates")


def status_result(spark: SparkSession, accepted: DataFrame, folders: StreamFolders) -> DataFrame:
    """The stored current state of the ``accepted`` reports."""
    return (_status_table(folders).read(spark).join(accepted.select("report_id"), "report_id", "left_semi")
            .select("report_id", "status", "admin_notes", "reviewed_at", "updated_at"))


def is_too_late(days: int = LATE_AFTER_DAYS) -> F.Column:
    """A reading is too late when it arrives more than ``days`` days after the end of its day (UTC)."""
    day_end = F.to_timestamp(F.date_add(F.col("obs_date"), 1))
    return F.col("received_at") > day_end + F.make_interval(days=F.lit(days))


STATION_DAYS = (
    "station_id bigint, obs_date date, reading_id bigint, location_key string, temperature double, humidity double, "
    "precipitation double, wind_speed double, received_at timestamp, batch_id bigint, month string")


def _latest_readings(rows: DataFrame) -> DataFrame:
    """The reading that counts for each station and day: the last received, then the one with the larger id."""
    payload = [c for c in rows.columns if c not in ("station_id", "obs_date", "month", "batch_id")]
    latest = rows.groupBy("station_id", "obs_date", "month").agg(
        F.max_by(F.struct(*payload, "batch_id"), F.struct("received_at", "reading_id", -F.col("batch_id"))).alias("r"))
    return latest.select("station_id", "obs_date", "month", "r.*")


def _station_days(folders: StreamFolders) -> CurrentTable:
    return CurrentTable(folders.path("station_days"), StructType.fromDDL(STATION_DAYS), "month", _latest_readings)


def _by_month(rows: DataFrame, day: str) -> DataFrame:
    return rows.withColumn("month", F.date_format(day, "yyyy-MM"))


def daily_climate(spark: SparkSession, data_dir: str, folders: StreamFolders, max_files: int | None = None) -> None:
    """Keep the latest on-time reading per station and day; too-late readings go to a late sink."""
    readings = _stream(spark, data_dir, "climate_readings", max_files)
    late = is_too_late()
    _run(readings.filter(late).writeStream.format("parquet")
         .option("checkpointLocation", folders.path("_checkpoint_late"))
         .option("path", folders.path("late")).outputMode("append"))
    on_time = curate.clean_readings(readings.filter(~late))
    _merge_stream(_by_month(on_time, "obs_date"), _station_days(folders), folders, "station_days")


def daily_climate_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return curate.station_days_to_daily(_station_days(folders).read(spark))


def _records(folders: StreamFolders, name: str, key: str) -> CurrentTable:
    """A feed without its re-sends."""
    schema = StructType([*SCHEMAS[name], *StructType.fromDDL("month string")])
    return CurrentTable(folders.path(name), schema, "month", lambda rows: rows.dropDuplicates([key]))


def current_matrix(spark: SparkSession, folders: StreamFolders, profiles: DataFrame) -> DataFrame:
    """The risk matrix of all rows merged so far, from the months that its windows of recent days reach."""
    station_days = _station_days(folders).read(spark)
    as_of = F.lit(station_days.agg(F.max("obs_date")).first()[0]).cast("date")

    def recent(rows: DataFrame, day: str, days: int) -> DataFrame:
        since = F.date_sub(as_of, days)
        return rows.filter((F.col("month") >= F.date_format(since, "yyyy-MM")) & (F.col(day) >= since))

    climate = curate.station_days_to_daily(recent(station_days, "obs_date", risk.RECENT_DAYS))
    records = _records(folders, "case_reports", "record_id").read(spark)
    health = curate.records_to_daily(recent(records, "report_date", risk.RECENT_DAYS))
    events = curate.disaster_events(recent(_records(folders, "disaster_events", "event_id").read(spark), "event_date",
                                           risk.DISASTER_WINDOW_DAYS))
    return risk.risk_matrix(risk.location_metrics(climate, health, risk.decayed_signal(events, as_of), profiles), profiles)


def risk_matrix(spark: SparkSession, data_dir: str, folders: StreamFolders, max_files: int | None = None,
                feeds: tuple[str, ...] = ("climate_readings", "case_reports", "disaster_events")) -> None:
    """Keep the stored risk matrix current as readings, case reports and disaster events arrive.

    Each micro-batch is merged into the current table of its feed, and the
    matrix is then computed anew from the recent months of all three.  It has
    one row per county and hazard and replaces the one before.
    """
    profiles = read_table(spark, data_dir, "districts")
    tables = {"climate_readings": (_station_days(folders), "obs_date"),
              "case_reports": (_records(folders, "case_reports", "record_id"), "report_date"),
              "disaster_events": (_records(folders, "disaster_events", "event_id"), "event_date")}

    def refresh() -> None:
        current_matrix(spark, folders, profiles).coalesce(1).write.mode("overwrite").parquet(folders.path("matrix"))

    for name in feeds:
        table, day = tables[name]
        rows = _stream(spark, data_dir, name, max_files)
        rows = curate.clean_readings(rows) if name == "climate_readings" else rows
        _merge_stream(_by_month(rows, day), table, folders, name, after=refresh)


def matrix_result(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The stored matrix."""
    return spark.read.parquet(folders.path("matrix"))
