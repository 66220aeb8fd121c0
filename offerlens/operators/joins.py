"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from offerlens.scratch import scratch_table

# Session config key for the number of left-side rows per tile (salt bucket).
TILE_ROWS_SETTING = "spark.offerlens.tileRows"
_DEFAULT_TILE_ROWS = 256
# Session config key for the maximum measured size at which ``materialize_join_side`` broadcasts a table.
BROADCAST_BYTES_SETTING = "spark.offerlens.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has few rows per key.

    Adaptive query execution splits a skewed key across tasks, but only if both sides come directly from a shuffle.
    A lookup table just grouped by the join keys needs no new shuffle, which would leave the skewed key in one task.
    Passing its keys through a generator hides that partitioning, at the cost of reshuffling the small side.
    """
    value_columns = [name for name in lookup_df.columns if name not in keys]
    return df.join(
        lookup_df.select(inline(array(struct(*keys))), *value_columns), list(keys), how
    )


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize the smaller, flat-schema side of a join and add a broadcast hint if its measured size allows.

    Spark would otherwise learn the size only after shuffling the large side too. Above the limit, or with
    broadcasts disabled, the join shuffles both sides and skewed keys are split as in ``lookup_join``.
    """
    materialized = scratch_table(df)
    return broadcast_if_small(
        materialized,
        materialized.agg(F.sum(estimate_row_bytes(materialized))).first()[0] or 0,
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes, assuming a flat schema."""
    byte_lengths = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    return sum(byte_lengths, lit(16 * len(df.columns)))


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether broadcast joins are enabled and ``n_bytes`` is within the configured limit."""
    is_enabled = not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    return is_enabled and n_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``can_broadcast`` allows ``n_bytes``, the sum of ``estimate_row_bytes`` over ``df``."""
    return broadcast(df) if can_broadcast(df.sparkSession, n_bytes) else df


def find_skewed_keys(left: DataFrame, key: str) -> DataFrame | None:
    """Return the keys that exceed one tile (salt bucket) with their ``n_tiles``, or None if there are none."""
    rows_per_tile = int(
        left.sparkSession.conf.get(TILE_ROWS_SETTING, str(_DEFAULT_TILE_ROWS))
    )
    tile_counts = left.groupBy(key).agg(
        ceil(count("*") / rows_per_tile).alias("n_tiles")
    )
    skewed_keys = scratch_table(tile_counts.filter(col("n_tiles") > 1))
    return None if skewed_keys.isEmpty() else skewed_keys


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, skewed_keys: DataFrame | None
) -> DataFrame:
    """Run a salted inner join on a many-to-many ``key``.

    Spark detects skew from a join's input bytes, not its output rows, so the keys from ``find_skewed_keys`` are
    salted explicitly. Each left row is hashed to one tile (salt bucket) and each right row is replicated to all of
    its key's tiles, which bounds its number of matches per tile.
    """
    if skewed_keys is None:
        return left.join(right, key)
    n_tiles = coalesce("n_tiles", lit(1))
    salted_left = left.join(skewed_keys, key, "left").withColumn(
        "tile", pmod(xxhash64(*left.columns), n_tiles)
    )
    replicated_right = right.join(skewed_keys, key, "left").withColumn(
        "tile", explode(sequence(lit(0), n_tiles - 1))
    )
    # Force a sort-merge join: a broadcast would leave the tiles in the few tasks that produced them.
    return (
        salted_left.drop("n_tiles")
        .hint("merge")
        .join(replicated_right.drop("n_tiles"), [key, "tile"])
        .drop("tile")
    )
