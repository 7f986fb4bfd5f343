"""Reading document tables, splitting words in SQL, and cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.plans.warehouse import shared_work_dir, small_batches
from fxmart.sources.tables import table_path

# White space between words: the space and the control characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of ``folder``, with all its columns."""
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps and retries see the same rows."""
    shared_work_dir(df.sparkSession)
    with small_batches(df.sparkSession):
        return df.checkpoint()


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")
