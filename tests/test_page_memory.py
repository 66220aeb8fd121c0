"""Tests that Python worker memory usage stays bounded as the number of pages grows."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lpad

from offerlens.functions.markup import parse_in_slices


def test_parse_in_slices_limits_peak_python_memory():
    pages = pa.array([f"{i:02000}" for i in range(10_000)])
    tracemalloc.start()
    encoded_pages = parse_in_slices(str.encode, pa.binary(), pages)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        encoded_pages.equals(pages.cast(pa.binary())) and peak_bytes < pages.nbytes / 10
    )


def test_arrow_batch_bytes_are_bounded_for_large_pages(spark):
    @arrow_udf("long")
    def batch_bytes(pages: pa.Array) -> pa.Array:
        return pa.array([pages.nbytes] * len(pages))

    pages = spark.range(200, numPartitions=1).select(
        lpad(col("id").cast("string"), 100_000, "x").alias("body")
    )
    assert pages.select(F.max(batch_bytes("body"))).first()[0] < 5_000_000
