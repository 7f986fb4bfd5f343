"""Day-partitioned catalog tables and the safe ways to replace their days.

A :class:`Warehouse` is one catalog database holding the staging tables, the
rejects table, the mart and the run log.  Days are replaced with Spark's
dynamic partition overwrite: new files are written to a staging folder and
swapped in per partition at commit, so a failed job leaves the old day
readable, and other days are never touched.  The overwrite mode is an option
of each table, so neither another session nor a job running beside the load
can change it.  Requested days that receive no rows are dropped with
``ALTER TABLE ... DROP PARTITION``, which Spark applies to its managed files.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.functions.dates import as_date
from fxmart.schemas import MART, RATES, RATES_BY_TIME, REJECTS, RUN_LOG, TRANSACTIONS, TableSpec

ALL_TABLES = (TRANSACTIONS, RATES, RATES_BY_TIME, MART, REJECTS, RUN_LOG)
# Derived copies kept in step with a table; recreating the table recreates them too.
COPIES = {RATES.name: (RATES_BY_TIME,)}
# Stored tables are mostly ids in hexadecimal digits, which only an entropy coder makes smaller.
COMPRESSION = "zstd"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows pass between Spark and Python in batches of this size, of which both sides hold some at once for every running task.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"
# Kept with each table, so an overwrite replaces only the days it writes, whatever the writing session's settings.
_OPTIONS = f"OPTIONS (partitionOverwriteMode 'dynamic', compression '{COMPRESSION}')"
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and work tables: ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local session
    without it gets a fresh local folder, which is then also registered as
    the checkpoint directory.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    d = tempfile.mkdtemp(prefix="fxmart-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the block and are put back after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_batches(spark: SparkSession):
    """Within this block jobs pass rows to Python in small batches, however long the texts are."""
    return settings(spark, {BATCH_SETTING: BATCH_BYTES})


def work_table(df: DataFrame, prefix: str = "work", **options: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet in a new folder of the shared work directory and read it back.

    Like a reliable checkpoint this cuts the lineage, so a lost executor
    recomputes nothing from the source and every later step sees the same
    rows; unlike one, the rows are stored compressed and by column, so a
    step that needs two columns reads only those.  ``options`` go to the
    Parquet writer.  Returns the re-read rows and the folder, which
    :func:`remove_work_table` deletes when done.  The shuffle files behind
    the rows go as soon as the table is written, not when Spark's driver
    happens to collect its garbage.
    """
    spark = df.sparkSession
    path = os.path.join(shared_work_dir(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")
    try:
        with settings(spark, {SHUFFLE_CLEANUP: "true", BATCH_SETTING: BATCH_BYTES}):
            df.write.options(**{"compression": COMPRESSION} | options).parquet(path)
    except Exception:
        remove_work_table(spark, path)
        raise
    return spark.read.schema(df.schema).parquet(path), path


def remove_work_table(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`work_table` wrote in this run.

    Needs the session's JVM gateway; a session without one (Spark Connect)
    leaves the folder in the work directory.
    """
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


def _ddl_type(t) -> str:
    return t.simpleString()


def _quote(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def _partition_values(fixed: dict[str, str]) -> list[str]:
    return [f"{_quote(k)} = '{v}'" for k, v in fixed.items()]


class Warehouse:
    """One catalog database with the staging, rejects, mart and run-log tables."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "fxmart") -> "Warehouse":
        """A fresh, empty warehouse in a new folder under the shared work directory."""
        token = uuid.uuid4().hex[:12]
        location = os.path.join(shared_work_dir(spark), f"{prefix}-{token}")
        wh = cls(spark, f"{prefix}_{token}", location)
        wh.create()
        return wh

    # -- catalog -----------------------------------------------------------

    def qualified(self, spec: TableSpec) -> str:
        return f"{_quote(self.database)}.{_quote(spec.name)}"

    def stored_columns(self, spec: TableSpec) -> list[str]:
        """Column order of the stored table: data columns, stored-only columns, then partition columns."""
        data = [c for c in spec.columns if c not in spec.partition]
        return data + [f.name for f in spec.stored_only] + list(spec.partition)

    def create(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        loc = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)}{loc}")
        for spec in specs:
            self.create_table(spec)

    def _table_ddl(self, spec: TableSpec) -> str:
        types = {f.name: f.dataType for f in (*spec.schema.fields, *spec.stored_only)}
        types.update({p: t for p, t in spec.partition_types.items() if p not in types})
        cols = ", ".join(f"{_quote(c)} {_ddl_type(types[c])}" for c in self.stored_columns(spec))
        parts = ", ".join(_quote(p) for p in spec.partition)
        return f"CREATE TABLE IF NOT EXISTS {self.qualified(spec)} ({cols}) USING parquet {_OPTIONS} PARTITIONED BY ({parts})"

    def create_table(self, spec: TableSpec) -> None:
        self.spark.sql(self._table_ddl(spec))

    def recreate_table(self, spec: TableSpec) -> None:
        """Drop the table and its derived copies if present, then create them all empty.

        A dropped table takes no copy with it, so each copy is dropped by name.
        """
        for t in (spec, *COPIES.get(spec.name, ())):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(t)}")
            self.create_table(t)

    def recreate(self, specs: Iterable[TableSpec] = ALL_TABLES) -> None:
        """Drop and create empty every table of ``specs`` (and their copies): a fresh warehouse."""
        for spec in specs:
            self.recreate_table(spec)

    # -- reads -------------------------------------------------------------

    def read(self, spec: TableSpec) -> DataFrame:
        """The whole table, data columns in declared order, then partition columns."""
        extra = [p for p in spec.partition if p not in spec.columns]
        return self.spark.table(self.qualified(spec)).select(*spec.columns, *extra)

    def read_as_loaded(self, spec: TableSpec) -> DataFrame:
        """The whole table with its stored-only columns, for loads that add to it."""
        return self.spark.table(self.qualified(spec))

    def scan(self, spec: TableSpec, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
        """Rows of an inclusive day range, read from those partitions only."""
        day_col = spec.partition[0]
        first, last = as_date(first_day), as_date(last_day)
        return self.read(spec).where(F.col(day_col).between(F.lit(first), F.lit(last)))

    def days_present(self, spec: TableSpec, **fixed: str) -> list[dt.date]:
        """Partition days of a table, under the ``fixed`` leading partition values if any, from the catalog (no data scan)."""
        within = f" PARTITION ({', '.join(_partition_values(fixed))})" if fixed else ""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(spec)}{within}").collect()
        values = [r[0].rsplit("=", 1)[1] for r in rows]
        return sorted(dt.date.fromisoformat(v) for v in values if v != "__HIVE_DEFAULT_PARTITION__")

    # -- writes ------------------------------------------------------------

    def _layout(self, spec: TableSpec, df: DataFrame, n_partitions: int | None) -> DataFrame:
        """Rows arranged for a partitioned write.

        A write that spans several partitions is rebalanced on the partition
        columns: adaptive execution cuts each day into tasks of the advisory
        size (a large day is split, small days are combined), so a backfill
        makes neither one huge task per day nor a small file per task and day.
        A write of one partition, or of rows that already lie by partition, keeps
        its upstream partitioning, which adaptive execution has already sized.  Within a day, files are sorted
        by the table's ``sort_by`` columns, so their min/max statistics serve
        reads by those.  Stored-only columns that ``df`` lacks are left empty.
        """
        absent = {f.name: F.lit(None).cast(f.dataType) for f in spec.stored_only if f.name not in df.columns}
        rows = df.withColumns(absent).select(*self.stored_columns(spec))
        if n_partitions is None or n_partitions > 1:
            rows = rows.hint("rebalance", *spec.partition)
        return rows.sortWithinPartitions(*spec.partition, *spec.sort_by)

    def _insert(self, spec: TableSpec, df: DataFrame, overwrite: bool = True, n_partitions: int | None = None) -> None:
        self._layout(spec, df, n_partitions).write.insertInto(self.qualified(spec), overwrite=overwrite)
        # A stream's batch is written by a session of its own, after which this one must list the files anew.
        self.spark.catalog.refreshTable(self.qualified(spec))

    def append(self, spec: TableSpec, df: DataFrame, n_partitions: int | None = None) -> None:
        """Add rows to their partitions without replacing anything."""
        self._insert(spec, df, overwrite=False, n_partitions=n_partitions)

    def drop_days(self, spec: TableSpec, days: Iterable[dt.date | str], **fixed: str) -> None:
        """Drop the day partitions (under fixed leading partition values) that are present, in one statement."""
        day_col = [p for p in spec.partition if p not in fixed][0]
        gone = {as_date(d) for d in days}.intersection(self.days_present(spec, **fixed))
        values = [[*_partition_values(fixed), f"{_quote(day_col)} = DATE'{d.isoformat()}'"] for d in sorted(gone)]
        if values:
            partitions = ", ".join(f"PARTITION ({', '.join(v)})" for v in values)
            self.spark.sql(f"ALTER TABLE {self.qualified(spec)} DROP IF EXISTS {partitions}")

    def drop_day(self, spec: TableSpec, day: dt.date | str, **fixed: str) -> None:
        """Drop one day partition (plus fixed leading partition values) if present."""
        self.drop_days(spec, [day], **fixed)

    def replace_days(
        self,
        spec: TableSpec,
        df: DataFrame,
        days: Iterable[dt.date | str],
        written_days: Iterable[dt.date] | None = None,
        by_day: bool = False,
        **fixed: str,
    ) -> None:
        """Make ``df`` the whole content of each requested day, leaving other days alone.

        ``df`` must hold only rows of the requested days.  Days with rows are
        swapped in by one dynamic-overwrite job; requested days without rows
        are dropped afterwards.  ``written_days`` (the days ``df`` holds) may
        be passed when the caller already knows them; otherwise they are read
        from ``df`` with a small aggregate.  ``by_day`` says that the rows of a
        day already lie in few partitions of ``df``, which are then written as they are.
        """
        day_col = [p for p in spec.partition if p not in fixed][0]
        requested = {as_date(d) for d in days}
        if written_days is None:
            written = {r[0] for r in df.select(day_col).distinct().collect()}
        else:
            written = set(written_days)
        stray = written - requested
        if stray:
            raise ValueError(f"{spec.name}: rows outside the requested days: {sorted(stray)[:5]}")
        if written:
            self._insert(spec, df, n_partitions=1 if by_day else len(written))
        if requested - written:
            self.drop_days(spec, requested - written, **fixed)

    def load_whole(self, spec: TableSpec, df: DataFrame) -> None:
        """Bulk-load rows into an empty table (all partitions they hold)."""
        self._insert(spec, df)

    def write_time_ordered_copy(self, df: DataFrame, days: Iterable[dt.date | str]) -> None:
        """Replace the given days of the time-ordered rate copy.

        The copy is partitioned by day and each file is sorted by publication
        time (see :meth:`_layout`), so time-range reads skip files by their
        min/max statistics.  It is written from the same rows as the primary
        rate table in the same load, which keeps the two in step.
        """
        self.replace_days(RATES_BY_TIME, df.select(*RATES.columns, "day"), days)

    def mark_done(self, days: Iterable[dt.date], job: str) -> None:
        """Record that ``job`` completed for each of ``days``."""
        days = sorted(set(days))
        if not days:
            return
        now = dt.datetime.now().replace(microsecond=0)
        df = self.spark.createDataFrame(
            [(now, job, d) for d in days], "completed_at timestamp_ntz, job string, data_day date"
        )
        self._insert(RUN_LOG, df, n_partitions=1)

    def done_days(self, job: str) -> set[dt.date]:
        return {r[0] for r in self.read(RUN_LOG).where(F.col("job") == job).select("data_day").distinct().collect()}
