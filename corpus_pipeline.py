"""Turn raw documents into a training corpus, stage by stage.

Each stage takes (spark, docs, tables folder) and returns the documents it
keeps.  ``run`` writes every stage's result to the shared scratch folder and
starts the next stage from there, so a lost executor never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import tables
from spendlens.llm.benchmark_leaks import find_leaks
from spendlens.llm.document_stats import held_out
from spendlens.llm.near_duplicates import group_near_duplicates
from spendlens.llm.quality_rules import judge_quality
from spendlens.llm.secrets import redact_secrets
from spendlens.llm.source_mix import repeated_by_mix
from spendlens.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row, ``row``, by which stages judge them.

    That is ``doc_id`` where every row has one of its own.  Otherwise rows get new
    numbers, and a copy is written down with them so that they stay the same.
    """
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.limit(1).count():
        return tables.stage(docs.withColumn("row", F.monotonically_increasing_id()), "corpus-rows")
    return docs.withColumn("row", F.col("doc_id").cast("long"))


def _by_row(numbered: DataFrame) -> DataFrame:
    return numbered.select(F.col("row").alias("doc_id"), "text")


def _only(numbered: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    return numbered.join(rows.select("row"), "row", "left_semi").select(columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows that pass the quality rules, each judged by its own text.

    Null, empty and very short texts go.  Rows that share a ``doc_id``, or have none, are
    judged one by one; those with a label teach the rules.
    """
    numbered = _numbered(docs)
    known = read_table(spark, tables_dir, tables.LABELS).where(~held_out()).select(
        F.col("doc_id").alias("labelled"), "quality")
    labels = numbered.select("row", "doc_id").join(known, F.col("doc_id") == F.col("labelled")).select(
        F.col("row").alias("doc_id"), "quality")
    judged = judge_quality(_by_row(numbered), labels)
    return _only(numbered, judged.where("kept").select(F.col("doc_id").alias("row")), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest number, if any has one.

    Exact copies count as near duplicates, also under one ``doc_id``.  Null and empty texts are
    like no other and all stay.
    """
    numbered = _numbered(docs)
    groups = group_near_duplicates(_by_row(numbered)).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = groups.join(numbered.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return _only(numbered, first.select("first.row"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows that repeat no benchmark item; null and empty texts repeat none."""
    numbered = _numbered(docs)
    leaks = find_leaks(_by_row(numbered), read_table(spark, tables_dir, tables.BENCHMARK))
    return numbered.join(leaks.select(F.col("doc_id").alias("row")), "row", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All rows, with secrets replaced in the text and lengths adjusted; null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each row as often as the balanced mix of sources uses it; rows without a source form one."""
    return repeated_by_mix(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = tables.documents(spark, tables_dir)
    for name, apply in STAGES:
        docs = tables.stage(apply(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
