"""Shared steps of the corpus jobs: reading documents, stable document keys and staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.sources.tables import read_table
from spendlens.sources.workspace import new_run_dir

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DOCUMENTS)


def key_of(doc_id: str = "doc_id") -> Column:
    """The document's number; documents without one come after all others."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that ends inside the block."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Later steps start from the written files, so a lost executor costs no
    recomputation, and the shuffle files behind the table are freed.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, fn: Callable[[pa.RecordBatch], Iterator[dict]], schema: str | StructType
) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it yields dictionaries of equally long columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in fn(batch):
                yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, schema)
