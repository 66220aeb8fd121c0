"""Date-partitioned Parquet tables with in-place updates and crash recovery."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from offerlens.sources import folders
from offerlens.sources.tables import create_empty_df, replace_partitions


class HistoryStore:
    """The offer history, partitioned by ``offer_date``.

    Partition overwrites are not atomic: a crash can leave a partition incomplete. New partition contents are therefore
    first written to a write-ahead journal, which can be replayed idempotently.
    """

    SCHEMA = "origin string, origin_id bigint, channel string, product string, offer_date date, seller string, price double"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = f"{folder}/offers"
        self._filled = f"{folder}/filled"
        self._journal = f"{folder}/journal"
        self._applied = f"{folder}/applied"

    def open(self, first_offers: DataFrame) -> "HistoryStore":
        """Initialize a new store with ``first_offers``, or replay any interrupted update in an existing one."""
        if not folders.exists(self.spark, self._filled):
            replace_partitions(first_offers, self.table, "offer_date")
            folders.mark(self.spark, self._filled)
        entry_id = self._next_entry()
        if folders.is_committed(self.spark, f"{self._journal}/{entry_id}"):
            self._apply(entry_id)
        return self

    def read(self) -> DataFrame:
        """Read all stored offers."""
        return _read(self.spark, self.table, self.SCHEMA)

    def replace_dates(self, offers: DataFrame) -> None:
        """Overwrite the date partitions present in ``offers``, which may safely be derived from ``read``."""
        entry_id = self._next_entry()
        folders.write_once(offers, f"{self._journal}/{entry_id}")
        self._apply(entry_id)

    def _next_entry(self) -> int:
        return len(folders.list_folder(self.spark, self._applied))

    def _apply(self, entry_id: int) -> None:
        offers = _read(self.spark, f"{self._journal}/{entry_id}", self.SCHEMA)
        replace_partitions(offers, self.table, "offer_date", "origin_id")
        folders.mark(self.spark, f"{self._applied}/{entry_id}")


class SnapshotArchive:
    """One snapshot per ``run_date``, visible only after its rows and then its completion marker are written."""

    SCHEMA = "run_date date, row_id bigint, channel string, product string, seller string, price_raw string"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = f"{folder}/snapshots"
        self._complete = f"{folder}/complete_dates"

    def complete_dates(self) -> set[date]:
        """Return the dates whose snapshots have been fully written."""
        return {
            date.fromisoformat(name)
            for name in folders.list_folder(self.spark, self._complete)
        }

    def store(self, snapshots: DataFrame, run_dates: Iterable[date]) -> None:
        """Write the snapshots, overwriting any partial output, and mark ``run_dates`` as complete."""
        replace_partitions(snapshots, self.table, "run_date", "row_id")
        for run_date in run_dates:
            folders.mark(self.spark, f"{self._complete}/{run_date.isoformat()}")

    def read(self) -> DataFrame:
        """Read the snapshots for all complete dates."""
        return _read(self.spark, self.table, self.SCHEMA).filter(
            col("run_date").isin(self.complete_dates())
        )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )
