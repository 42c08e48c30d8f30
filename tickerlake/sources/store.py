"""Idempotent stores on plain Parquet.

Three layouts:

* ``append_new_keys`` keeps a table partitioned by day and appends only rows
  whose key is not stored yet.  Existing keys are read only from the days the
  batch touches (their list becomes a partition filter), so the cost of a load
  follows the batch, not the table.  A load is replay-safe: running the same
  batch again finds every key and appends nothing.
* ``VersionedTable`` writes each new state as a complete version folder and
  switches readers to it once the write has committed (``_SUCCESS``).  It
  serves small tables; Spark never overwrites a path it is reading.
* ``DayTable`` is for large tables whose rows may be replaced. A version is a
  short list of day folders; it carries over those of all untouched days, so a
  batch of one day writes one day.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.columns import utc_date_of_epoch
from tickerlake.operators.dedup import first_per_key_by_columns
from tickerlake.operators.lookup import MAX_BROADCAST_ROWS
from tickerlake.session import cut_lineage


def partitioned_writer(df: DataFrame, *partition_cols: str):
    """A writer laid out by ``partition_cols``.

    The rebalance hint lets adaptive execution split a hot partition value
    over several tasks and merge small ones, so each value gets a few
    right-sized files instead of one file per upstream task.
    """
    return df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def holds_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds data files or partitions, whether or not a success marker was written."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and any(s.getPath().getName()[0] not in "_." for s in fs.listStatus(p))


def first_per_new_key(batch: DataFrame, known: DataFrame | None, keys: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """The first row by ``prefer`` of each key in ``batch`` that ``known`` lacks, in ranges of ``keys``.

    Stored keys come as rows without other columns and win their key, so there is no join. The rows are shuffled
    once, for the choice and for their place in the store. All copies of one key meet in one task.
    """
    rows = batch.withColumn("_arrived", F.lit(True))
    if known is not None:
        rows = rows.unionByName(known.select(*keys).withColumn("_arrived", F.lit(False)), allowMissingColumns=True)
    first = first_per_key_by_columns(rows.repartitionByRange(*keys), keys, ["_arrived", *prefer])
    return first.where("_arrived").select(*batch.columns)


def append_new_keys(
    spark: SparkSession,
    store_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    partition_col: str | None = None,
    prefer: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append the batch rows whose key is not stored (the stored row always wins).

    ``batch`` must hold one row per key, or be a written table from which the first row
    by ``prefer`` is chosen for each key. Such a table is read again instead of copied, and
    its ``partition_col`` must follow from the key. Returns the store as it is now, and its
    part in the partitions that the batch touches.
    """
    touched, known = F.lit(True), None
    if holds_files(spark, store_path):
        batch = cut_lineage(batch, "batch") if prefer is None else batch
        if partition_col:
            touched = F.col(partition_col).isin([r[0] for r in batch.select(partition_col).distinct().collect()])  # days, a short list
        known = spark.read.schema(batch.schema).parquet(store_path).where(touched)
    if prefer is not None:
        if known is not None:
            # Few new keys, as in a repeated delivery, are broadcast, so that the other rows are never shuffled.
            new = cut_lineage(batch.select(*keys).distinct().join(known.select(*keys), list(keys), "left_anti"), "new-keys")
            if new.count() <= MAX_BROADCAST_ROWS:
                batch, known = batch.join(F.broadcast(new), list(keys), "left_semi"), None
        # Ranges that start with the partition column keep each partition in few files.
        fresh = first_per_new_key(batch, known, [*([partition_col] if partition_col else []), *keys], prefer)
        writer = fresh.write.partitionBy(partition_col) if partition_col else fresh.write
    else:
        fresh = batch if known is None else batch.join(known.select(*keys), list(keys), "left_anti")
        writer = partitioned_writer(fresh, partition_col) if partition_col else fresh.write
    writer.mode("append").option("compression", "zstd").parquet(store_path)
    stored = spark.read.schema(fresh.schema).parquet(store_path)
    return stored, stored.where(touched)


class VersionedTable:
    """A table whose states are complete version folders ``<root>/v=<n>``.

    ``read`` returns the newest committed version; ``commit`` writes the next
    one, which becomes current only when its write has committed.
    """

    _VERSION = re.compile(r"^v=(\d+)$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        if not path_exists(self.spark, self.root):
            return []
        fs, p = _fs(self.spark, self.root)
        found = []
        for status in fs.listStatus(p):
            m = self._VERSION.match(status.getPath().getName())
            if m and has_data(self.spark, f"{self.root}/{status.getPath().getName()}"):
                found.append(int(m.group(1)))
        return sorted(found)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(self.path(v))

    def commit(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        version = (self.current_version() or 0) + 1
        writer = partitioned_writer(df, *partition_by) if partition_by else df.write
        writer.mode("errorifexists").parquet(self.path(version))
        return version


def bucketed_ids(spark: SparkSession, path: str, column: str) -> str:
    """Name of a table of one text ``column`` under ``path``, dealt to buckets by it, so that joins on it don't shuffle the table.

    The number of buckets is that of shuffle partitions when the table is first made.
    """
    fs, p = _fs(spark, path)
    made = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    folder = next((n for n in made if n.startswith("buckets-")), f"buckets-{spark.conf.get('spark.sql.shuffle.partitions')}")
    name = f"ids_{hashlib.md5(path.encode()).hexdigest()}"
    fs.mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{folder}"))
    buckets = folder.removeprefix("buckets-")
    at = f"{path}/{folder}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({column} STRING) USING parquet CLUSTERED BY ({column}) SORTED BY ({column}) INTO {buckets} BUCKETS LOCATION '{at}'")
    spark.catalog.refreshTable(name)
    return name


class DayTable:
    """A table by UTC day of ``epoch`` whose versions share the folders of untouched days.

    ``<root>/days`` lists, for each version, the folders that make up each day. Readers
    see a version once its list has committed, so never a part of one. A write that
    failed leaves folders that no list names.
    """

    def __init__(self, spark: SparkSession, root: str, epoch: str = "created_utc"):
        self.spark, self.root, self.epoch = spark, root.rstrip("/"), epoch
        self.lists = VersionedTable(spark, f"{self.root}/days")

    def current_version(self) -> int | None:
        return self.lists.current_version()

    def folders(self) -> list[tuple[str, str]]:
        """Day and folder of the current version; a few for each day."""
        listed = self.lists.read()
        return [] if listed is None else sorted(tuple(r) for r in listed.select("date", "folder").collect())

    def days_of(self, rows: DataFrame) -> list[str]:
        return [r[0] for r in rows.select(utc_date_of_epoch(self.epoch).cast("string")).distinct().collect()]

    def read(self, days: Collection[str] | None = None) -> DataFrame | None:
        """All rows, or those of ``days``; None if there are none."""
        paths = [folder for day, folder in self.folders() if days is None or day in days]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, rows: DataFrame, replace: bool = False) -> int:
        """Add ``rows`` to their days, or ``replace`` these days by them; returns the new version."""
        path = f"{self.root}/data/{uuid.uuid4().hex[:12]}"
        partitioned_writer(rows.withColumn("date", utc_date_of_epoch(self.epoch)), "date").parquet(path)
        fs, p = _fs(self.spark, path)
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        written = {n.removeprefix("date="): f"{path}/{n}" for n in names if n.startswith("date=")}
        kept = [(day, folder) for day, folder in self.folders() if not (replace and day in written)]
        listed = self.spark.createDataFrame(kept + sorted(written.items()), "date string, folder string")
        return self.lists.commit(listed.coalesce(1))


def insert_ignore(table: DayTable, batch: DataFrame, keys: Sequence[str]) -> int | None:
    """New version = stored rows + batch rows with new keys (``batch`` one row per key); only the new rows are written."""
    batch = cut_lineage(batch, "batch")
    stored = table.read(table.days_of(batch))
    fresh = batch if stored is None else batch.join(stored.select(*keys), list(keys), "left_anti")
    return table.current_version() if fresh.isEmpty() else table.commit(fresh)


def merge_days(table: DayTable, batch: DataFrame, keys: Sequence[str]) -> int | None:
    """New version = batch rows + stored rows whose key the batch lacks; only the days of the batch are written.

    The day must follow from the key, so that a key stays on its day.
    """
    batch = cut_lineage(batch, "batch")
    days = table.days_of(batch)
    stored = table.read(days)
    if stored is not None:
        batch = batch.unionByName(stored.join(batch.select(*keys), list(keys), "left_anti"))
    return table.commit(batch, replace=True) if days else table.current_version()


def upsert(table: VersionedTable, batch: DataFrame, keys: Sequence[str]) -> int:
    """New version = batch rows + stored rows whose key the batch lacks (the new row wins)."""
    stored = table.read()
    if stored is None:
        return table.commit(batch)
    kept = stored.join(batch.select(*keys), list(keys), "left_anti")
    return table.commit(kept.unionByName(batch.select(*stored.columns)))


def update_columns(stored: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Update-only merge: set ``columns`` from ``updates`` on matching keys; no rows are added."""
    u = updates.select(*keys, F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = stored.join(u, list(keys), "left")
    return joined.select(
        *[F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in stored.columns]
    )


def refresh_partitions(view: DataFrame, view_path: str, partition_col: str) -> None:
    """Rewrite only the partitions present in ``view`` (dynamic partition overwrite)."""
    partitioned_writer(view, partition_col).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(view_path)
