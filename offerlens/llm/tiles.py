"""Split oversized cells of a similarity index into tiles, so that no task compares an unbounded group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from offerlens.operators.joins import materialize_join_side


def assign_tiles(
    members: DataFrame, cell_cols: Sequence[str], tile_rows: int
) -> DataFrame:
    """Add ``tile`` and ``is_visitor`` so that each (member, resident) pair of a cell occurs in exactly one tile.

    ``members`` must have the ``cell_cols``, ``node`` and ``is_resident`` columns. A cell with at most ``tile_rows``
    members is a single tile. In larger cells, residents and members are each hash-partitioned into parts of about that
    size, with one tile per pair of parts. In the output, ``is_resident`` and ``is_visitor`` flag which sides of the
    comparison a row is on within its tile.
    """
    part_counts = members.groupBy(*cell_cols).agg(
        greatest(lit(1), ceil(count_if("is_resident") / tile_rows)).alias(
            "n_resident_parts"
        ),
        ceil(count("*") / tile_rows).alias("n_parts"),
    )
    oversized_cells = materialize_join_side(part_counts.filter(col("n_parts") > 1))
    if oversized_cells.isEmpty():
        return members.withColumns(
            {"tile": lit(0).cast("long"), "is_visitor": lit(True)}
        )

    n_resident_parts = coalesce("n_resident_parts", lit(1))
    n_parts = coalesce("n_parts", lit(1))
    resident_part = pmod(xxhash64("node"), n_resident_parts)
    visitor_part = pmod(xxhash64("node"), n_parts)
    visitor_tiles = sequence(visitor_part, n_resident_parts * n_parts - 1, n_parts)
    resident_tiles = sequence(
        resident_part * n_parts, (resident_part + 1) * n_parts - 1
    )
    tiles = when(
        col("is_resident"), array_union(visitor_tiles, resident_tiles)
    ).otherwise(visitor_tiles)
    role_flags = {
        "is_resident": col("is_resident")
        & (floor(col("tile") / n_parts) == resident_part),
        "is_visitor": col("tile") % n_parts == visitor_part,
    }
    replicated = members.join(oversized_cells, list(cell_cols), "left").withColumn(
        "tile", explode(tiles)
    )
    return replicated.withColumns(role_flags).drop("n_resident_parts", "n_parts")
