"""Tests for the external shuffle that distributes documents across shards."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from offerlens.llm import queries
from offerlens.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.samples import documents, edge_case_documents
from tests.support import assert_same_rows, load


def assert_balanced_and_contiguous(assignments, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = edge_case_documents()
    sharded = shuffle_into_shards(
        documents(spark, rows), 3, seed=1, bucket_bytes=100_000
    )
    stored = write_shards(sharded, str(tmp_path / "out"))
    assert_same_rows(
        stored.select("doc_id", "text", "bucket"), [(*row, "clash") for row in rows]
    )
    assert_balanced_and_contiguous(
        list(map(tuple, stored.select("shard", "slot").collect())), 3
    )
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        tables = (
            pq.ParquetFile(file).read() for file in sorted(shard_dir.glob("*.parquet"))
        )
        slots = [slot for table in tables for slot in table["slot"].to_pylist()]
        assert slots == list(range(len(slots)))


def test_shards_sample_data_evenly_without_data_loss(spark, sample_dir):
    result = queries.shuffle_and_shard_documents(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode() for row in load(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(
        list(map(tuple, result.select("shard", "slot").collect())), 16
    )


def test_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(n_partitions, seed):
        docs = spark.range(3000, numPartitions=n_partitions).selectExpr(
            "id as doc_id", "'same' as text"
        )
        sharded = shuffle_into_shards(docs, 4, seed)
        rows = sharded.select("shard", "slot", "doc_id", spark_partition_id()).collect()
        assert max(Counter(row[-1] for row in rows).values()) < 900
        return np.array([row.doc_id for row in sorted(rows)])

    ids = get_shuffled_ids(1, seed=7)
    assert (ids == get_shuffled_ids(3, seed=7)).all() and (
        ids == get_shuffled_ids(1, seed=-8)
    ).mean() < 0.01
    assert (
        abs(np.corrcoef(ids, np.arange(3000))[0, 1]) < 0.06
        and abs((np.diff(ids) > 0).mean() - 0.5) < 0.02
    )


@pytest.mark.parametrize("text", ["'same'", "string(id)"])
def test_null_ids_do_not_cause_bucket_skew(spark, text):
    def collect_sharded_rows(n_partitions):
        columns = (
            "if(id % 3 = 0, null, id) as doc_id",
            f"{text} as text",
            "map('kind', 'note') as tags",
        )
        docs = spark.range(15_000, numPartitions=n_partitions).selectExpr(*columns)
        sharded = shuffle_into_shards(docs, 4, seed=3, bucket_bytes=100_000)
        rows = sorted(
            sharded.select(
                "shard", "slot", "doc_id", "text", "tags.kind", spark_partition_id()
            ).collect()
        )
        assert Counter(row[2:5] for row in rows) == Counter(
            docs.select("doc_id", "text", "tags.kind").collect()
        )
        return rows

    rows = collect_sharded_rows(1)
    assert rows == collect_sharded_rows(5)
    assert_balanced_and_contiguous([row[:2] for row in rows], 4)
    assert max(Counter(row[-1] for row in rows).values()) < 1700
    assert (
        min(
            Counter(row.shard for row in rows if row.doc_id is None)[shard]
            for shard in range(4)
        )
        > 1000
    )


def test_handles_fewer_rows_than_shards_and_empty_input(spark, tmp_path):
    sharded = shuffle_into_shards(documents(spark, [(1, "a"), (2, None)]), 4, seed=0)
    assert_balanced_and_contiguous(
        list(map(tuple, sharded.select("shard", "slot").collect())), 4
    )
    assert (
        write_shards(
            shuffle_into_shards(documents(spark, []), 2, seed=0), str(tmp_path / "out")
        ).collect()
        == []
    )
