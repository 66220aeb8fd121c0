"""Parquet tables that streaming jobs write to, partitioned by micro-batch.

A batch's partition is immutable once written, which makes writes idempotent: a batch replayed after a restart skips
its committed writes, completes the rest, and takes effect exactly once.
"""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    desc,
    lit,
    unix_date,
)
from pyspark.sql.types import StructType

from offerlens.operators.groups import first_per_group
from offerlens.operators.offers import collect_dates
from offerlens.scratch import scratch_table
from offerlens.sources import folders
from offerlens.sources.tables import create_empty_df

_BATCH_PARTITION_PREFIX = "batch_id="
_EPOCH = date(1970, 1, 1)


class AppendTable:
    """An append-only table with one partition per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, batch_id bigint"

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows."""
        return folders.write_once(df.select(*self.columns), self._folder(batch_id))

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return folders.is_committed(self.spark, self._folder(batch_id))

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch ids, optionally only those less than ``before``."""
        names = folders.list_folder(self.spark, self.path)
        started_ids = sorted(
            int(name.removeprefix(_BATCH_PARTITION_PREFIX))
            for name in names
            if name.startswith(_BATCH_PARTITION_PREFIX)
        )
        candidate_ids = [
            batch_id for batch_id in started_ids if before is None or batch_id < before
        ]
        # Batches run sequentially, so only the last one can be uncommitted.
        return (
            candidate_ids[:-1]
            if candidate_ids and not self.has(candidate_ids[-1])
            else candidate_ids
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally only those with an id less than ``before``."""
        return self.read_batches(self.batch_ids(before)).drop("batch_id")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        if not batch_ids:
            return create_empty_df(self.spark, self._schema)
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_PARTITION_PREFIX}{batch_id}"


class DatePartitionedTable:
    """An append-only table partitioned by ``event_date`` and batch, as ``day=<days since 1970>/batch_id=<id>``.

    A batch lists and reads only the partitions of the dates it affects, so its cost does not grow with the number of
    batches written to other dates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, event_date: Column):
        self.spark = spark
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, day int, batch_id bigint"
        self._day = unix_date(event_date)
        self._finished = f"{path}/_finished"

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its rows."""
        df = scratch_table(df.select(*self.columns))
        self._write_once(
            batch_id, df.withColumn("day", self._day).hint("rebalance", "day")
        )
        return df

    def append_unshuffled(
        self, batch_id: int, df: DataFrame, order_by: str
    ) -> DataFrame:
        """Like ``append``, for rows read directly from the source: each task writes one file per date.

        The rows are neither materialized nor shuffled first. They are sorted by ``order_by`` so that its repeated
        values compress well. Rows with a null date are written but not returned. The dates are observed during the
        write, so the source is scanned only once.
        """
        df = df.select(*self.columns)
        if folders.exists(self.spark, f"{self._finished}/{batch_id}"):
            dates = collect_dates(df, date_from_unix_date(self._day))
        else:
            observation = Observation()
            observed_df = df.withColumn("day", self._day).observe(
                observation, collect_set("day").alias("days")
            )
            self._write_once(batch_id, observed_df, order_by)
            dates = [
                _EPOCH + timedelta(epoch_day)
                for epoch_day in sorted(observation.get["days"])
            ]
        stored_df = self.read_dates(dates, before=batch_id + 1)
        return stored_df.filter(col("batch_id") == batch_id).drop("batch_id")

    def read_dates(self, dates: Iterable[date], before: int) -> DataFrame:
        """Read the given dates from batches with an id less than ``before``, including the ``batch_id`` column."""
        paths = (
            f"{self.path}/day={(partition_date - _EPOCH).days}"
            for partition_date in dates
        )
        return self._read(
            [path for path in paths if folders.exists(self.spark, path)], before
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        committed_ids = list(map(int, folders.list_folder(self.spark, self._finished)))
        return self._read(
            [self.path] if committed_ids else [], max(committed_ids, default=0) + 1
        ).drop("batch_id")

    def _write_once(self, batch_id: int, df: DataFrame, *order_by: str) -> None:
        if not folders.exists(self.spark, f"{self._finished}/{batch_id}"):
            sorted_df = df.withColumn("batch_id", lit(batch_id)).sortWithinPartitions(
                "day", "batch_id", *order_by
            )
            writer = sorted_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("day", "batch_id").parquet(self.path, compression="zstd")
            folders.mark(self.spark, f"{self._finished}/{batch_id}")

    def _read(self, paths: list[str], before: int) -> DataFrame:
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        df = (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self._schema)
        )
        return df.filter(col("batch_id") < before).drop("day")


class UpsertTable:
    """A merge-on-read table with one current row per key.

    A batch writes only its upserts and deletes to ``changes``, and readers take the latest version of each key.
    Every ``compact_every`` batches, a full snapshot of the table is written to ``copies``, and later reads start
    from that snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 20,
    ):
        self.keys = list(keys)
        self.compact_every = compact_every
        self._changes = AppendTable(
            spark, f"{path}/changes", f"{schema}, is_removed boolean"
        )
        self._copies = AppendTable(spark, f"{path}/copies", schema)

    def upsert(
        self, batch_id: int, df: DataFrame, is_removed: Column | bool = False
    ) -> DataFrame:
        """Upsert the rows by key and return them. Rows matching ``is_removed`` delete their key and are omitted."""
        changes = self._changes.append(
            batch_id, df.withColumn("is_removed", lit(is_removed))
        )
        if (batch_id + 1) % self.compact_every == 0:
            self._copies.append(batch_id, self.read(before=batch_id + 1))
        return self._present(changes)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch's changes are committed."""
        return self._changes.has(batch_id)

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows that were current before the given batch.

        Two filters apply before versions are deduplicated, to avoid shuffling the rest of the table: ``like`` is
        semi-joined on the key columns it contains, and ``where`` is a predicate that, if it matches a version, must
        also match all later versions of that key.
        """
        snapshot_ids = self._copies.batch_ids(before)[-1:]
        end_id = (
            max(self._changes.batch_ids(), default=-1) + 1 if before is None else before
        )
        change_batch_ids = list(
            filter(self.has, range(max(snapshot_ids, default=-1) + 1, end_id))
        )
        versions = self._changes.read_batches(change_batch_ids)
        if snapshot_ids:
            versions = versions.unionByName(
                self._copies.read_batches(snapshot_ids).withColumn(
                    "is_removed", lit(False)
                )
            )
        if where is not None:
            versions = versions.filter(where)
        if like is not None:
            join_keys = [key for key in self.keys if key in like.columns]
            versions = versions.join(
                like.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        return self._present(first_per_group(versions, self.keys, [desc("batch_id")]))

    def _present(self, versions: DataFrame) -> DataFrame:
        return versions.filter(~col("is_removed")).select(*self._copies.columns)
