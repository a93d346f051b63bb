"""A ledger of streamed statement lines that forgets users on request.

Statement lines and erasure requests arrive as two streams.  A request removes
all that its user sent until then; what arrives later is kept.  Each micro-batch
stores only its own lines, in folders by user bucket.  A bucket is written anew,
without erased lines and replaced versions, when a request names one of its users,
and also in turn, one bucket per batch, so that no bucket gathers many small files.
Its earlier folders are then out of use: ``unused_folders`` lists them for deletion.

Under ``out``:
  lines/      the stored lines; a batch counts once its lines are written
  requests/   the erasure requests of each batch, held against lines that come late
  rewritten/  the buckets that each batch wrote anew
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.parse import parse_amount
from spendlens.functions.text import is_blank
from spendlens.operators.statements import has_id, stripped_id
from spendlens.sources.ledger_store import BUCKET_COLUMN, DEFAULT_BUCKETS, buckets_of, user_bucket
from spendlens.streaming.inbox import committed_batches, new_attempt, write_batch

LINE_COLUMNS = ["user_id", "filename", "line_no", "transaction_id", "amount", "arrived_at"]
_STORED = ("user_id string, filename string, line_no long, transaction_id string, amount decimal(18,2), "
           f"arrived_at timestamp_ntz, batch int, {BUCKET_COLUMN} int")


def ledger_lines(lines: DataFrame) -> DataFrame:
    """The statement lines with a merchant and an amount that fits, in the stored columns."""
    valid = lines.withColumn("amount", parse_amount(F.col("amount"))).where(
        ~is_blank(F.col("merchant")) & F.col("amount").isNotNull())
    return valid.withColumn("transaction_id", F.when(has_id(), stripped_id())).select(*LINE_COLUMNS)


def latest_versions(lines: DataFrame) -> DataFrame:
    """One line per user and transaction: the last to arrive, then of the larger file name, then the
    first of its file.  Lines without an id are transactions of their own."""
    alone = F.when(F.col("transaction_id").isNull(), F.struct("filename", "line_no"))
    version = F.struct("arrived_at", "filename", (-F.col("line_no")).alias("back"), "amount")
    latest = lines.groupBy("user_id", "transaction_id", alone.alias("alone")).agg(F.max(version).alias("v"))
    return latest.select("user_id", "v.filename", (-F.col("v.back")).alias("line_no"), "transaction_id", "v.amount",
                         "v.arrived_at")


def without_erased(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """The lines that arrived after the last erasure request of their user, if there is one."""
    last = requests.groupBy("user_id").agg(F.max("requested_at").alias("erased_until"))
    kept = lines.join(last, "user_id", "left").where("erased_until is null or arrived_at > erased_until")
    return kept.drop("erased_until")


def _tables(spark: SparkSession, path: str, before: int | None) -> list[str]:
    return [folder for batch, folder in sorted(committed_batches(spark, path).items()) if before is None or batch < before]


def _in_use(spark: SparkSession, out: str, before: int | None) -> Column:
    """Whether a folder, by its batch and bucket, is not older than its bucket's last rewriting."""
    folders = _tables(spark, f"{out}/rewritten", before)
    if not folders:
        return F.lit(True)
    since = spark.read.parquet(*folders).groupBy("bucket").agg(F.max("batch").alias("batch")).collect()
    first = F.create_map(*[F.lit(number) for row in since for number in row])
    return F.col("batch") >= F.coalesce(F.try_element_at(first, F.col(BUCKET_COLUMN)), F.lit(0))


def _stored(spark: SparkSession, out: str, before: int | None) -> DataFrame:
    folders = _tables(spark, f"{out}/lines", before)
    if not folders:
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).option("basePath", f"{out}/lines").parquet(*folders)


def lines_in_use(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The stored lines that count, with their batch and bucket; with ``before``, those of earlier batches."""
    last = max(committed_batches(spark, f"{out}/lines"), default=-1) + 1
    before = last if before is None else before
    return _stored(spark, out, before).where(_in_use(spark, out, before))


def current_lines(spark: SparkSession, out: str) -> DataFrame:
    """The ledger: the latest version of every transaction that was not erased."""
    return latest_versions(lines_in_use(spark, out).select(*LINE_COLUMNS))


def unused_folders(spark: SparkSession, out: str) -> list[str]:
    """Folders whose lines were erased or moved; nothing reads them, so they may be deleted."""
    last = max(committed_batches(spark, f"{out}/lines"), default=-1) + 1
    old = _stored(spark, out, last).where(~_in_use(spark, out, last))
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    return sorted(row[0] for row in old.select(folder).distinct().collect())


def stream_erase_users(lines: DataFrame, requests: DataFrame, out: str, checkpoint: str,
                       buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store arriving statement ``lines`` and carry out arriving erasure ``requests``.

    Both are streams: statement lines with ``arrived_at``, and rows with ``user_id`` and
    ``requested_at``.  Takes all that has arrived, stops, and returns the ledger; a later
    call with the same folders goes on from there.  The result does not depend on which
    stream is ahead, on the size of batches or on restarts.
    """
    spark = lines.sparkSession
    arriving = ledger_lines(lines).unionByName(requests.select("user_id", "requested_at"), allowMissingColumns=True)

    def handle(batch: DataFrame, number: int) -> None:
        if number in committed_batches(spark, f"{out}/lines"):
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        asked = batch.where("requested_at is not null").select("user_id", "requested_at")
        write_batch(asked, f"{out}/requests", number)
        rewritten = sorted({*buckets_of(asked, buckets), number % buckets})
        write_batch(spark.createDataFrame([(b, number) for b in rewritten], "bucket int, batch int"),
                    f"{out}/rewritten", number)

        earlier = lines_in_use(spark, out, number).where(F.col(BUCKET_COLUMN).isin(rewritten))
        new = batch.where("requested_at is null")
        kept = without_erased(
            earlier.select(*LINE_COLUMNS).unionByName(new.select(*LINE_COLUMNS)),
            spark.read.parquet(*_tables(spark, f"{out}/requests", number + 1)))
        placed = latest_versions(kept).withColumn(BUCKET_COLUMN, user_bucket(F.col("user_id"), buckets))
        placed.hint("rebalance", BUCKET_COLUMN).write.partitionBy(BUCKET_COLUMN).parquet(
            new_attempt(f"{out}/lines", number))
        batch.unpersist()

    query = (arriving.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_lines(spark, out)
