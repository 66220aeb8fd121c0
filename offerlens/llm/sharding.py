"""Uniformly shuffle a corpus into shards, using a two-pass external shuffle (Rao 1961; Sandelius 1962).

Records are randomly partitioned into buckets that fit in memory, and each bucket is then shuffled with Fisher-Yates.
Concatenating the buckets gives a uniformly random permutation of all records, which is split into equal-sized shards.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from offerlens.llm.corpus import estimate_document_bytes
from offerlens.llm.tasks import Batches, sizes_to_bounds, map_batches
from offerlens.scratch import scratch_table

_ADDED_COLUMNS = ("slot", "shard")
_ROWS_PER_BATCH = 1024
# A bucket is redistributed if it exceeds this multiple of the target size in bytes.
_SKEW_FACTOR = 2
_COPIES_PER_RUN = 4096


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int,
    bucket_bytes: int = 32 << 20,
    key_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot`` in it (contiguous from 0). Shard sizes differ by at most one row.

    Rows are bucketed by a seeded hash of ``key_columns``, so duplicate texts and rows from one source are distributed
    like any others. A bucket skewed by null or duplicate keys is redistributed by hashing each row's content, salted
    with its index among identical rows. The order depends only on the rows and arguments, not on partitioning or retries.

    Duplicate rows and rows with null, empty or very long texts are preserved unchanged. Other columns are passed
    through, but existing ``shard`` and ``slot`` columns are replaced. Empty input returns an empty DataFrame.
    """
    docs = docs.drop(*_ADDED_COLUMNS)
    records, row_counts = _assign_buckets(
        docs, key_columns, seed, n_shards, bucket_bytes
    )
    bucket_starts = docs.sparkSession.sparkContext.broadcast(
        sizes_to_bounds(row_counts)
    )
    shard_starts = -(-np.arange(n_shards) * int(row_counts.sum()) // n_shards)

    def shuffle_bucket(batches: Batches) -> Batches:
        if not (buffered := list(batches)):
            return
        bucket_id = buffered[0]["bucket"][0].as_py()
        rows = pa.concat_batches(buffered)
        buffered.clear()
        # Input order is nondeterministic, so sort by content hash first to make the shuffle reproducible.
        order = np.argsort(rows["content_hash"].to_numpy())
        # This is numpy's Fisher-Yates shuffle.
        np.random.default_rng([seed % 2**64, bucket_id]).shuffle(order)
        for start in range(0, len(order), _ROWS_PER_BATCH):
            records = pa.RecordBatch.from_struct_array(
                rows["record"].take(order[start : start + _ROWS_PER_BATCH])
            )
            position = bucket_starts.value[bucket_id] + start + np.arange(len(records))
            shard = (
                np.searchsorted(shard_starts, position, "right").astype(np.int32) - 1
            )
            added_columns = [position - shard_starts[shard], shard]
            yield pa.record_batch(
                [*records.columns, *added_columns],
                [*records.schema.names, *_ADDED_COLUMNS],
            )

    buckets = records.repartitionById(len(row_counts), "bucket").withColumn(
        "content_hash", _content_hash(docs)
    )
    schema = docs.withColumns({"slot": lit(0).cast("long"), "shard": lit(0)}).schema
    return map_batches(buckets, shuffle_bucket, schema.toDDL())


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard (``shard=N``) to the new directory ``path``, and return the data read back.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _assign_buckets(
    docs: DataFrame,
    key_columns: Sequence[str],
    seed: int,
    min_buckets: int,
    bucket_bytes: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return every row as a ``record`` struct with its ``bucket``, and the row count of each bucket."""
    key_hash = xxhash64(lit(seed), *key_columns)
    row_sizes = scratch_table(
        docs.select(key_hash.alias("lot"), estimate_document_bytes().alias("n_bytes"))
    )
    n_buckets = max(
        min_buckets,
        math.ceil((row_sizes.agg(F.sum("n_bytes")).first()[0] or 0) / bucket_bytes),
    )

    def hash_to_bucket(hash_value: Column) -> Column:
        return pmod(hash_value, lit(n_buckets)).cast("int").alias("bucket")

    row_counts, byte_counts = _collect_bucket_totals(
        row_sizes, hash_to_bucket(col("lot")), n_buckets, count("*"), F.sum("n_bytes")
    )
    records = docs.select(hash_to_bucket(key_hash), struct("*").alias("record"))
    skewed_buckets = np.flatnonzero(
        (byte_counts > _SKEW_FACTOR * bucket_bytes) & (row_counts > 1)
    )
    if not len(skewed_buckets):
        return records, row_counts

    is_skewed = col("bucket").isin(skewed_buckets.tolist())
    numbered = _number_duplicates(
        records.filter(is_skewed),
        math.ceil(byte_counts[skewed_buckets].sum() / bucket_bytes),
    )
    salted_bucket = hash_to_bucket(xxhash64(lit(seed), _content_hash(docs), "copy"))
    [n_reassigned] = _collect_bucket_totals(
        numbered, salted_bucket, n_buckets, count("*")
    )
    row_counts[skewed_buckets] = 0
    return (
        records.filter(~is_skewed).union(numbered.select(salted_bucket, "record")),
        row_counts + n_reassigned,
    )


def _collect_bucket_totals(
    df: DataFrame, bucket: Column, n_buckets: int, *aggregations: Column
) -> np.ndarray:
    """Collect per-bucket aggregates to the driver. They take far less memory than Spark's own per-task metadata."""
    bucket_ids, *columns = df.groupBy(bucket).agg(*aggregations).toArrow().columns
    totals = np.zeros((len(aggregations), n_buckets), np.int64)
    totals[:, bucket_ids.to_numpy()] = [column.to_numpy() for column in columns]
    return totals


def _number_duplicates(records: DataFrame, n_partitions: int) -> DataFrame:
    """Return each ``record`` with its ``copy`` index among identical records.

    A window would send all duplicates to one task, so they are counted and then regenerated in chunks across many tasks.
    """
    counted = scratch_table(
        records.groupBy("record").agg((count("*") - 1).alias("last"))
    )
    chunks = counted.withColumn(
        "first", explode(sequence(lit(0), "last", lit(_COPIES_PER_RUN)))
    )
    copy_indices = sequence("first", least("last", col("first") + _COPIES_PER_RUN - 1))
    return chunks.repartition(n_partitions).select(
        "record", explode(copy_indices).alias("copy")
    )


def _content_hash(docs: DataFrame) -> Column:
    """Hash a ``record`` with the schema of ``docs``. Spark cannot hash maps, so columns with maps are cast to strings."""
    record = col("record")
    return xxhash64(
        *(
            record[name].cast("string") if "map<" in dtype else record[name]
            for name, dtype in docs.dtypes
        )
    )
