"""Declared schemas of the raw tables and generic readers and writers.

Every raw table is read with its schema declared up front, so a drifting file
fails loudly instead of being re-inferred, and Parquet column pruning and
filter pushdown work from the first scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hazardlens.session import path_exists

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


SCHEMAS: dict[str, T.StructType] = {
    "districts": _fields(
        ("location_key", _S), ("ordinal", T.IntegerType()), ("county_label", _S),
        ("climate_region", _S), ("lat", _D), ("lng", _D),
        ("default_temperature", _D), ("default_humidity", _D),
        ("default_precipitation", _D), ("default_wind_speed", _D),
        ("bias_malaria", _D), ("bias_cholera", _D), ("bias_dengue", _D),
        ("bias_floods", _D), ("bias_drought", _D)),
    "place_aliases": _fields(("alias", _S), ("key", _S), ("kind", _S)),
    "action_catalog": _fields(("hazard", _S), ("language", _S), ("level", _S),
                              ("position", T.IntegerType()), ("action", _S)),
    "climate_readings": _fields(
        ("reading_id", _L), ("station_id", _L), ("location_key", _S),
        ("obs_date", T.DateType()), ("temperature", _D), ("humidity", _D),
        ("precipitation", _D), ("wind_speed", _D), ("source", _S), ("received_at", _TS)),
    "climate_docs": _fields(
        ("doc_id", _L), ("location_key", _S), ("lat", _D), ("lng", _D), ("fetched_at", _TS),
        ("properties", T.StructType([T.StructField(
            "parameter", T.MapType(_S, T.MapType(_S, _D)), True)]))),
    "case_reports": _fields(
        ("record_id", _L), ("facility_id", _L), ("location_key", _S),
        ("report_date", T.DateType()), ("disease", _S), ("cases", _L), ("deaths", _L),
        ("hospitalizations", _L), ("source", _S), ("received_at", _TS)),
    "disaster_events": _fields(
        ("event_id", _L), ("event_date", T.DateType()), ("location_key", _S),
        ("disaster_type", _S), ("severity_score", _D), ("affected_population", _L),
        ("reported_at", _TS)),
    "emergency_reports": _fields(
        ("report_id", _L), ("submitted_at", _TS), ("reporter_name", _S), ("reporter_phone", _S),
        ("county", _S), ("location_detail", _S), ("emergency_type", _S), ("severity", _S),
        ("description", _S), ("people_affected", _S)),
    "report_updates": _fields(
        ("update_id", _L), ("report_id", _L), ("status", _S), ("admin_notes", _S),
        ("updated_at", _TS)),
    "risk_requests": _fields(
        ("request_id", _L), ("requested_at", _TS), ("location", _S), ("region", _S),
        ("county", _S), ("disease", _S), ("horizon", _S), ("language", _S),
        ("context", _fields(("temperature", _D), ("humidity", _D), ("precipitation", _D),
                            ("wind_speed", _D), ("history_signal", _D), ("hazard_signal", _D)))),
    "indicator_pages": _fields(
        ("page_id", _L), ("indicator", _S), ("fetched_at", _TS),
        ("value", T.ArrayType(_fields(("spatial_code", _S), ("period", _S),
                                      ("numeric_value", _D), ("display_value", _S),
                                      ("sex", _S))))),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV with a header row and a declared schema (dates parse per the schema)."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A JSON array (or JSON lines) of flat records with a declared schema."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_dataset(spark: SparkSession, *candidates: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the first candidate path that exists: Parquet, or CSV when it ends in .csv."""
    for path in candidates:
        if path_exists(spark, path):
            if path.endswith(".csv"):
                if schema is None:
                    raise ValueError("a CSV dataset needs a declared schema")
                return read_csv(spark, path, schema)
            reader = spark.read.schema(schema) if schema is not None else spark.read
            return reader.parquet(path)
    raise FileNotFoundError(f"none of the candidate datasets exists: {candidates}")


def write_dataset(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Snappy Parquet, optionally partitioned.

    The output is committed by Spark's file committer, so a rerun after a stop
    replaces the whole table and leaves it equal to a clean run.
    """
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the paths' sizes and modification times (changes whenever an input file changes)."""
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        summary = fs.getContentSummary(hpath)
        status = fs.getFileStatus(hpath)
        parts.append(f"{p}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]
