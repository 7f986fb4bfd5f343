"""Continuous staging of source transactions and of the mart.

Source rows arrive as files in a folder, in arrival order; a row can arrive
days after its timestamp and an exact repeat can arrive again later.  Each
micro-batch is classified with the batch staging rules and merged into the
day partitions it touches: rows already staged (or already quarantined) are
left out, and only the remainder is appended.  Rows are compared as the source spells them, so two that differ
only in the capitals of their operation id are both staged, as in a batch load.
The rows of a batch are shuffled once, by day, to meet digests of the stored
ones and to be written.  Because the merge is idempotent, a micro-batch replayed after
a failure or restart adds nothing twice, and no watermark is needed: no late
row is ever dropped.  The mart is refreshed for every day a batch holds valid
rows of, staged before or not, so a replay also finishes a batch that stopped
between staging and the mart.  The warehouse tables are the state; the streaming
checkpoint only records which files were read.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fxmart.operators.metrics import global_metrics
from fxmart.operators.quality import classify_transaction_rows, source_spelling, staged_transaction_columns
from fxmart.plans.mart import merge_into_mart
from fxmart.plans.staging import TRANSACTIONS_SOURCE, _reject_rows
from fxmart.plans.warehouse import Warehouse
from fxmart.schemas import BASE_CURRENCY, REJECTS, TRANSACTIONS, TRANSACTIONS_SCHEMA
from fxmart.sources.delimited import TRANSACTION_LINES, format_line

# Rows of one day that a task merges and writes; a larger day is split.
PIECE_ROWS = 250_000
# What a staged row counts for in that, as only its digest is moved.
DIGEST_SHARE = 1 / 8


def read_transaction_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Source transaction files of ``folder`` as a stream, oldest files first, with the declared schema.

    Each micro-batch is compared with all that is staged of its days, so a
    batch takes every file that waits, or ``max_files_per_trigger`` if given;
    results do not depend on the batch size.
    """
    reader = spark.readStream.schema(TRANSACTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def row_digest() -> Column:
    """128 bits of a SHA-256 hash over all columns of a source row, written as an extract line."""
    return F.unhex(F.substring(F.sha2(format_line(TRANSACTION_LINES), 256), 1, 32))


def day_piece(rows_per_day: dict[dt.date, float]) -> Column:
    """The piece of its day that a source row falls into: one for most days, more for days of many rows."""
    large = [x for d, n in rows_per_day.items() if n > PIECE_ROWS for x in (F.lit(d), F.lit(math.ceil(n / PIECE_ROWS)))]
    if not large:
        return F.lit(0).cast("bigint")
    return F.pmod(F.xxhash64("operation_id"), F.coalesce(F.try_element_at(F.create_map(*large), F.col("day")), F.lit(1)))


def unstaged(rows: DataFrame, staged: DataFrame, piece: Column) -> DataFrame:
    """The distinct ``rows`` that are not among the ``staged`` ones, those of a day in few partitions.

    One shuffle brings the rows of a piece of a day together, with no more than a digest of each staged row.
    """
    known = staged.select("day", piece.alias("piece"), row_digest().alias("known"))
    met = rows.withColumn("piece", piece).unionByName(known, allowMissingColumns=True).repartition("day", "piece")
    digests = met.withColumn("digest", F.coalesce("known", row_digest()))
    same = Window.partitionBy("day", "piece", "digest").orderBy(F.col("known").desc_nulls_last())
    first = digests.withColumn("nth", F.row_number().over(same)).where(F.col("nth") == 1)
    return first.where(F.col("known").isNull()).select(rows.columns)


def stage_batch(wh: Warehouse, batch: DataFrame) -> list[dt.date]:
    """Merge one batch of source rows into staging and rejects; returns the days of its valid rows, new or not."""
    classified = classify_transaction_rows(batch.select(*TRANSACTIONS.columns))
    valid = F.col("reason").isNull()
    counts = classified.groupBy("day").agg(F.count_if(valid).alias("valid"), F.count_if(~valid).alias("rejected")).collect()
    sizes = {r.day: r.valid for r in counts if r.valid}
    reject_days = sorted(r.day for r in counts if r.rejected)
    if reject_days:
        rejects = _reject_rows(classified.where(~valid), format_line(TRANSACTION_LINES), TRANSACTIONS_SOURCE).distinct()
        old_rejects = wh.read(REJECTS).where(
            (F.col("source_table") == TRANSACTIONS_SOURCE) & F.col("load_day").isin(reject_days)
        )
        new_rejects = rejects.join(old_rejects, ["raw_line", "source_table", "load_day"], "left_anti")
        wh.append(REJECTS, new_rejects, n_partitions=len(reject_days))
    if sizes:
        existing = wh.read_as_loaded(TRANSACTIONS).where(F.col("day").isin(sorted(sizes)))
        for day, n in existing.groupBy("day").count().collect():
            sizes[day] += n * DIGEST_SHARE
        staged = existing.withColumn("operation_id", F.coalesce("source_operation_id", "operation_id"))
        fresh = unstaged(classified.where(valid).drop("reason"), staged, day_piece(sizes))
        wh.append(TRANSACTIONS, fresh.select(*staged_transaction_columns(), source_spelling(), "day"), n_partitions=1)
    return sorted(sizes)


def start_staging_stream(
    stream: DataFrame,
    wh: Warehouse,
    checkpoint_location: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep ``wh``'s staging current from a stream of source transaction rows."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(
        lambda batch, _epoch: stage_batch(wh, batch)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh_batch(wh: Warehouse, batch: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY) -> list[dt.date]:
    """Stage one batch, then recompute and upsert the mart rows of the days it holds."""
    days = stage_batch(wh, batch)
    if days:
        tx = wh.read(TRANSACTIONS).where(F.col("day").isin(days))
        day_rates = rates.where(F.col("day").isin(days))
        merge_into_mart(wh, global_metrics(tx, day_rates, base), days, mode="upsert")
    return days


def start_metrics_stream(
    stream: DataFrame,
    rates: DataFrame,
    wh: Warehouse,
    checkpoint_location: str,
    available_now: bool = True,
    base: int = BASE_CURRENCY,
) -> StreamingQuery:
    """Keep staging and the mart current from a stream of source transactions.

    ``rates`` are staged-form rates with their ``day`` (read as a table);
    each micro-batch recomputes the days it holds, with exact distinct
    sender counts, and upserts their groups into the mart.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(
        lambda batch, _epoch: refresh_batch(wh, batch, rates, base)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
