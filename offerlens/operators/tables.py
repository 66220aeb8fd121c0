"""General-purpose DataFrame helpers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row, regardless of how many downstream filters use them.

    Catalyst inlines a projected expression into each downstream filter, which repeats JSON, page and price
    parsing. It does not inline the output of a generator.
    """
    return df.withColumns(columns).select(*df.columns, inline(array(struct(*columns))))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
