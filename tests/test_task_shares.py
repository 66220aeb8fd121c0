"""Task count grows with the number of offers while task size stays bounded, even with few shuffle partitions configured."""

import re

import pyarrow.parquet as pq
import pytest

from offerlens.operators import groups
from offerlens.operators.offers import product_daily_mean
from offerlens.plans.registry import get_all_jobs
from offerlens.plans.sql import get_statement
from offerlens.sources.tables import read_history
from tests.support import (
    US,
    assert_matches_sql,
    history,
    get_physical_plan,
    write_tables,
)

TASK_ROWS = 40

# Forty "Fan" products have three sellers over eight days; one seller has date gaps.
# "Pot" is a skewed key with many sellers, one of which has many offers per day.
OWN_OFFERS = [
    (f"Fan {fan_id}", day_number, US, 10)
    for fan_id in range(40)
    for day_number in range(8)
]
OFFERS = [
    *OWN_OFFERS,
    *(
        (product, day_number, "Shop A", 11 if day_number < 4 else 9)
        for product, day_number, _, _ in OWN_OFFERS
    ),
    *(
        (product, day_number, "Shop B", 17 - day_number)
        for product, day_number, _, _ in OWN_OFFERS
        if day_number % 7 == 0
    ),
    *(
        ("Pot", day_number, f"Shop {shop}" if shop else US, (shop + day_number) % 9)
        for day_number in (1, 3)
        for shop in range(30)
    ),
    *(
        ("Pot", day_number, "Shop 1", i % 7 / day_number)
        for day_number in (1, 3)
        for i in range(30)
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("shares"), offer_history=history(OFFERS)
    )


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(
        {
            groups.TASK_ROWS_SETTING: str(TASK_ROWS),
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.mark.parametrize(
    ("group_rows", "combined"), [(1000, [False]), (25, [False, True])]
)
def test_map_side_aggregation_applies_only_to_skewed_keys(
    spark, data_dir, configure, group_rows, combined
):
    configure({groups.GROUP_ROWS_SETTING: str(group_rows)})
    fragments_above_scans = get_physical_plan(
        product_daily_mean(read_history(spark, data_dir))
    ).split("FileScan")[:-1]
    assert [
        "partial_sum" in fragment.rpartition("Exchange")[2]
        for fragment in fragments_above_scans
    ] == combined


def test_timeline_is_sorted_in_bounded_range_partitions(spark, data_dir, tmp_path):
    timeline_df = get_all_jobs()["our_rank_timeline"](spark, data_dir, str(tmp_path))
    n_lines = assert_matches_sql(
        timeline_df, data_dir, get_statement("our_rank_timeline")
    )
    line_numbers_per_file = [
        pq.read_table(file)["line_no"].to_pylist()
        for file in sorted(tmp_path.glob("rank_timeline/*.parquet"))
    ]
    assert [
        line_no for line_numbers in line_numbers_per_file for line_no in line_numbers
    ] == list(range(1, n_lines + 1))
    assert max(map(len, line_numbers_per_file)) < 2 * TASK_ROWS
