"""Session settings the jobs are designed for.

The jobs lean on adaptive query execution: runtime broadcast of small
aggregates (a size check made on real statistics), coalescing of small
shuffle partitions and splitting of skewed join partitions (one user or one
file may hold a large share of the rows).  ``configure`` applies these only
where the cluster has not set them already.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def explicit_settings(spark: SparkSession) -> set[str]:
    """Keys set explicitly on this session or cluster (not built-in defaults)."""
    return {row[0] for row in spark.sql("SET").collect()}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings that the session or cluster does not set itself."""
    chosen = explicit_settings(spark)
    for key, value in RECOMMENDED.items():
        if key not in chosen:
            spark.conf.set(key, value)
    return spark
