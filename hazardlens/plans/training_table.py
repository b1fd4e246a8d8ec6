"""The outbreak model's training table, built from whatever features the monthly panel has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import clean, labels, series as series_ops
from hazardlens.plans import ingest
from hazardlens.session import checkpoint_root
from hazardlens.sources.curate import DISEASE_COLUMNS
from hazardlens.sources.tables import write_dataset

TARGET = "cases"
LAGS = (1, 2, 3)


def feature_columns(panel: DataFrame, target: str = TARGET) -> list[str]:
    """All numeric columns of the panel but the target and the counts of single diseases."""
    counts = {target, *(f"{d}_cases" for d in DISEASE_COLUMNS)}
    return [f.name for f in panel.schema if f.name not in counts
            and f.dataType.typeName() in ("double", "float", "long", "integer", "short", "byte", "decimal")]


def training_rows(panel: DataFrame, target: str = TARGET) -> tuple[DataFrame, DataFrame]:
    """Scaled features, target and lags with split and label, and the scaling (column_name, min, max).

    ``panel`` has a location and a date beside its measures.  Rows without all
    values are dropped, the rest of each location is split in time order, and
    only its training rows set the label's threshold and the scaling.
    """
    columns = [*feature_columns(panel, target), target]
    rows = panel.select("location", "date", *[F.col(c).cast("double").alias(c) for c in columns])
    rows = clean.drop_nonfinite(series_ops.add_lags(rows, columns, LAGS, keys=["location"]))
    rows = labels.outbreak_labels(series_ops.chronological_split(rows, keys=["location"]), target)
    scaled = [*columns, *series_ops.lag_columns(columns, LAGS)]
    stats = clean.minmax_stats(rows.filter("split = 'train'"), scaled)
    return clean.minmax_apply(rows, stats).select("location", "date", "split", F.col("label").cast("int").alias("label"),
                                                  *scaled), stats


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly panel, computed once for the scaling, the label and the rows."""
    checkpoint_root(spark)
    return ingest.build_monthly_panel(spark, data_dir).checkpoint()


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, validation and test months with their label and scaled features."""
    return training_rows(_panel(spark, data_dir))[0]


def write_training_table(spark: SparkSession, data_dir: str, table_path: str, scaling_path: str) -> None:
    """Write the training table, and the list of its columns with their min and max for scoring later months."""
    rows, scaling = training_rows(_panel(spark, data_dir))
    write_dataset(scaling, scaling_path)
    write_dataset(rows, table_path)
