"""Tables with one current row per key, merged from streamed batches that survive a stop at any point.

A batch touches only some partitions of the table.  These are merged with it
and staged in full, and then replace the stored ones.  A stop while they are
being replaced loses nothing: before anything else is merged, the next run
puts complete staged partitions in place.  Merging a batch twice changes
nothing, so a batch that Spark replays is harmless.  One job writes a table at
a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardlens.session import hadoop_path, path_exists


@dataclass(frozen=True)
class CurrentTable:
    """``combine`` leaves one row per key of rows with ``schema``, whose column ``part`` sets the partition.

    It must give the same result however often and in whatever order rows are combined.
    """
    path: str
    schema: StructType
    part: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows; none if nothing has been merged yet."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path)

    def _replace(self, spark: SparkSession, staged: str) -> None:
        (spark.read.schema(self.schema).parquet(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.part).parquet(self.path))

    def _finish(self, spark: SparkSession) -> None:
        """Put staged partitions in place that a stop left behind, and note that this is done."""
        fs, root = hadoop_path(spark, f"{self.path}_staged")
        for status in fs.listStatus(root) if fs.exists(root) else []:
            staged = status.getPath().toString()
            if path_exists(spark, f"{staged}/_SUCCESS") and not path_exists(spark, f"{staged}/_replaced"):
                self._replace(spark, staged)
                fs.create(hadoop_path(spark, f"{staged}/_replaced")[1]).close()

    def merge(self, incoming: DataFrame, name: str) -> None:
        """Merge a batch; ``name`` is its own and the same when it is replayed."""
        spark = incoming.sparkSession
        self._finish(spark)
        staged = f"{self.path}_staged/{name}"
        if path_exists(spark, f"{staged}/_replaced"):
            return
        incoming = incoming.select(*self.schema.names)
        parts = [r[0] for r in incoming.select(self.part).distinct().collect()]
        if not parts:
            return
        stored = self.read(spark).filter(F.col(self.part).isin(parts))
        self.combine(stored.unionByName(incoming)).select(*self.schema.names).write.mode("overwrite").parquet(staged)
        self._replace(spark, staged)
        fs, made = hadoop_path(spark, staged)
        fs.delete(made, True)
