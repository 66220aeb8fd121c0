"""On-disk storage for a tokenized corpus: one compressed file per shard, each containing a wavelet matrix.

A store is a directory. ``shards`` has one single-row Parquet file per shard, with the bit-planes, their rank directory
and the ids and lengths of the shard's documents, so each shard can be queried from one file. Parquet is only used as a
container: it provides compression, support for every file system Spark can access, and commits that tolerate executor
loss. ``index`` is written last and records the start offset of each shard in the corpus.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, when

from offerlens.llm.corpus import select_id_and_text, estimate_num_partitions
from offerlens.llm.tasks import (
    Batches,
    sizes_to_bounds,
    map_batches,
    iter_slabs,
    unflatten,
)
from offerlens.llm.tokenizing import TOKEN_ID_DTYPE, encoder_for, broadcast_tokenizer
from offerlens.llm.wavelet import WaveletMatrix
from offerlens.operators.joins import materialize_join_side

_SHARD_SCHEMA = "part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, planes binary, directory binary"
_INDEX_SCHEMA = "part int, shard int, start long"
_PARTS_PER_SECTION = 1024

Shard = pa.StructScalar


@dataclass(frozen=True)
class TokenStore:
    """A token store in the directory ``path``. Positions are zero-based token offsets into the whole corpus."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        eos_id: int,
        shard_tokens: int = 1 << 22,
        partition_bytes: int = 32 << 20,
    ) -> "TokenStore":
        """Tokenize each text, append ``eos_id``, and write the result to a new directory in ascending ``doc_id`` order.

        Shards hold whole documents and are flushed soon after reaching ``shard_tokens``, so a very long text produces
        a larger shard. A null or empty text is stored as just ``eos_id``. Null ids sort first, rows with the same id
        are ordered by text, and duplicate rows are kept. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)

        def build_shards(batches: Batches) -> Batches:
            buffer, n_shards = [], 0
            for slab in iter_slabs(batches):
                token_ids, bounds = encoder_for(
                    tokenizer_broadcast.value
                ).encode_documents(slab["text"], eos_id)
                # Copy the doc ids, since a view would keep the texts of the whole batch in memory.
                buffer.append(
                    (pa.concat_arrays([slab["doc_id"]]), np.diff(bounds), token_ids)
                )
                partition_id = slab["part"][0].as_py()
                if sum(len(ids) for _, _, ids in buffer) >= shard_tokens:
                    yield _build_shard_row(partition_id, n_shards, buffer)
                    buffer, n_shards = [], n_shards + 1
            if buffer:
                yield _build_shard_row(partition_id, n_shards, buffer)

        n_parts = max(
            estimate_num_partitions(docs, partition_bytes),
            spark.sparkContext.defaultParallelism,
        )
        ordered = (
            select_id_and_text(docs)
            .repartitionByRange(n_parts, "doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        shards = map_batches(
            ordered.withColumn("part", spark_partition_id()),
            build_shards,
            _SHARD_SCHEMA,
        )
        writer = shards.write.options(
            **{"maxRecordsPerFile": 1, "parquet.enable.dictionary": False}
        )
        writer.parquet(f"{path}/shards", compression="zstd")
        store = cls(spark, path)
        _compute_shard_offsets(store._shards()).write.parquet(f"{path}/index")
        return store

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document, including its EOS token."""

        def read_documents(shard: Shard, matrix: WaveletMatrix, start: int) -> dict:
            sizes = shard["doc_tokens"].values.to_numpy()
            ids = unflatten(
                matrix.decode().astype(TOKEN_ID_DTYPE), bounds := sizes_to_bounds(sizes)
            )
            return {
                "doc_id": shard["doc_ids"].values,
                "start": start + bounds[:-1],
                "n_tokens": sizes,
                "ids": ids,
            }

        return self._ask(
            self._placed_shards(),
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, stop)`` without decoding entire shards."""

        def read_tokens(_: Shard, matrix: WaveletMatrix, shard_start: int) -> dict:
            positions = np.arange(
                max(start, shard_start), min(stop, shard_start + matrix.length)
            )
            return {
                "position": positions,
                "token": matrix.access(positions - shard_start),
            }

        candidates = self._index().filter(col("start") < stop)
        part_range = candidates.agg(
            F.max(when(col("start") <= start, col("part"))), F.max("part")
        ).first()
        # Filtering on ``part`` lets the scan skip all other files using their Parquet statistics.
        shards = self._placed_shards().filter(
            col("part").between(part_range[0] or 0, part_range[1] or 0)
        )
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        return self._ask(
            shards.filter(overlaps), read_tokens, "position long, token long"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each ``token``, using two rank operations per plane and shard."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(_: Shard, matrix: WaveletMatrix, __: int) -> dict:
            token_counts = [
                matrix.rank(token, matrix.length) for token in unique_tokens
            ]
            return {
                "token": np.array(unique_tokens, np.int64),
                "n": np.array(token_counts, np.int64),
            }

        shard_counts = self._ask(
            self._placed_shards(), count_tokens, "token long, n long"
        )
        return shard_counts.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of ``token``, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(shard: Shard, matrix: WaveletMatrix, start: int) -> dict:
            positions = matrix.occurrences(token)
            bounds = sizes_to_bounds(shard["doc_tokens"].values.to_numpy())
            doc_idx = np.searchsorted(bounds, positions, "right") - 1
            doc_ids = shard["doc_ids"].values.take(doc_idx)
            return {
                "position": start + positions,
                "doc_id": doc_ids,
                "offset": positions - bounds[doc_idx],
            }

        return self._ask(
            self._placed_shards(),
            find_occurrences,
            "position long, doc_id long, offset long",
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def _placed_shards(self) -> DataFrame:
        return self._shards().join(
            materialize_join_side(self._index()), ["part", "shard"]
        )

    @staticmethod
    def _ask(
        shards: DataFrame,
        query_fn: Callable[[Shard, WaveletMatrix, int], dict],
        schema: str,
    ) -> DataFrame:
        def query_shards(batches: Batches) -> Batches:
            for shard in _iter_shards(batches):
                yield pa.record_batch(
                    query_fn(shard, _deserialize_matrix(shard), shard["start"].as_py())
                )

        return map_batches(shards, query_shards, schema)


def open_shard(path: str) -> WaveletMatrix:
    """Load the wavelet matrix from one shard file, for data loaders that run without Spark."""
    return _deserialize_matrix(next(_iter_shards(pq.ParquetFile(path).iter_batches())))


def _iter_shards(batches: Batches) -> Iterator[Shard]:
    for batch in batches:
        yield from batch.to_struct_array()


def _deserialize_matrix(shard: Shard) -> WaveletMatrix:
    planes = shard["planes"].as_buffer()
    directory = shard["directory"].as_buffer()
    return WaveletMatrix.from_bytes(shard["n_tokens"].as_py(), planes, directory)


def _build_shard_row(
    part: int, shard: int, buffer: list[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    doc_ids, doc_lengths, token_ids = zip(*buffer)
    matrix = WaveletMatrix.build(np.concatenate(token_ids))
    planes, directory = matrix.to_bytes()
    list_offsets = [0, sum(map(len, doc_ids))]
    return pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "shard": pa.array([shard], pa.int32()),
            "n_tokens": [matrix.length],
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, pa.concat_arrays(doc_ids)
            ),
            "doc_tokens": pa.ListArray.from_arrays(
                list_offsets, np.concatenate(doc_lengths)
            ),
            "planes": [planes],
            "directory": [directory],
        }
    )


def _compute_shard_offsets(shards: DataFrame) -> DataFrame:
    """Compute shard offsets with a two-level prefix sum, so the global window gets one row per 1,024 partitions."""
    sizes = shards.select(
        "part",
        "shard",
        "n_tokens",
        floor(col("part") / _PARTS_PER_SECTION).alias("section"),
    )

    def sum_prior_tokens(window):
        return F.sum("n_tokens").over(window) - col("n_tokens")

    sections = sizes.groupBy("section").agg(F.sum("n_tokens").alias("n_tokens"))
    sections = sections.select(
        "section", sum_prior_tokens(Window.orderBy("section")).alias("section_start")
    )
    local_offsets = sizes.withColumn(
        "within",
        sum_prior_tokens(Window.partitionBy("section").orderBy("part", "shard")),
    )
    start = col("section_start") + col("within")
    return local_offsets.join(sections, "section").select(
        "part", "shard", start.alias("start")
    )
