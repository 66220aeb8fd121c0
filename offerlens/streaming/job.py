"""Base class and deduplication helper for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from offerlens.functions.dates import utc_date
from offerlens.operators.tables import union_by_name
from offerlens.scratch import resolve_output_folder, scratch_scope
from offerlens.streaming.tables import DatePartitionedTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``, by default a new path in the shared folder.

    A new instance with the same folder resumes the job. Reusing the folder for a different job type raises an error.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder, type(self).__name__)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background with the given trigger, for example ``processingTime="5 minutes"``."""
        scoped_apply = scratch_scope()(self.apply)
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(scoped_apply)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()


def deduplicate_batch(
    batch: DataFrame,
    batch_id: int,
    tables: Sequence[DatePartitionedTable],
    keys: list[str],
    time_column: str,
) -> DataFrame:
    """Return the distinct rows of a batch whose keys no earlier batch has written to ``tables``.

    The tables must be partitioned by the date of ``time_column``. A redelivered row is identical in all columns, so
    earlier copies fall within the batch's dates and time range. All other files are skipped, however late it arrives.
    """
    timestamp = col(time_column)
    micros = unix_micros(time_column)
    dates, *bounds = batch.agg(
        collect_set(utc_date(timestamp)), F.min(micros), F.max(micros)
    ).first()
    stored = union_by_name(
        *(table.read_dates(dates, before=batch_id) for table in tables)
    )
    candidates = stored.filter(
        timestamp.between(
            *(timestamp_micros(lit(bound).cast("long")) for bound in bounds)
        )
    )
    return batch.distinct().join(candidates.select(*keys), keys, "left_anti")
