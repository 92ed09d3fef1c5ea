"""An upsert table kept as a change log partitioned by micro-batch.

Each micro-batch writes the rows it changes into its own ``batch_id=N`` partition with dynamic
partition overwrite. A micro-batch that is replayed after a restart rewrites the same
partition, so the table never holds a batch twice (exactly-once with Spark's checkpointed
offsets). The current state of a key is its row from the latest batch that touched it
(merge on read).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace micro-batch ``batch_id``'s partition of the log at ``path`` with ``df``."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def ensure(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty log at ``path`` if there is none (appending no rows changes nothing)."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(BATCH_COLUMN).parquet(path)


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_by_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the latest batch that wrote it (batch column dropped)."""
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])
