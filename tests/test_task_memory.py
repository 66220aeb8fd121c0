"""Each task averages a bounded number of offers, even when few cores are available."""

import pyarrow.parquet as pq
import pytest

from offerlens.operators import groups
from offerlens.plans.registry import get_all_jobs
from offerlens.plans.sql import get_statement
from offerlens.sources.tables import table_path
from tests.support import (
    US,
    make_arrow_table,
    history,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    """Write a few offers to an 80 MB file, using synthetic padding in the channel column."""
    data_dir = write_tables(tmp_path_factory.mktemp("bulky"))
    own_offers = [("Fan", day_number, US, 10) for day_number in range(8)]
    offers = history(
        (
            own_offers
            + [
                ("Fan", day_number, "Shop A", 11 if day_number < 4 else 9)
                for day_number in range(8)
            ]
        )
        * 5
    )
    table = make_arrow_table(
        "offer_history",
        [(offer_id, "x" * 2**20, *rest) for offer_id, _, *rest in offers],
    )
    pq.write_table(
        table,
        table_path(data_dir, "offer_history"),
        5,
        compression="none",
        use_dictionary=False,
    )
    return data_dir


def sum_peak_memory_bytes(node) -> int:
    """Return the peak memory of an executed plan node and its descendants, summed over their tasks."""
    metric = node.metrics().get("peakMemory")
    children = node.children()
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        sum_peak_memory_bytes(children.apply(i)) for i in range(children.size())
    )


def test_seller_shares_peak_memory_does_not_grow_with_product_name_length(
    spark, tmp_path, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"}
    )
    peak_bytes = []
    for name_length in (10, 1000):
        # The synthetic names are left-padded and differ only in their suffix.
        names = [str(i).rjust(name_length, "x") for i in range(4000)]
        offers = [
            (name, 1, seller, price)
            for name in names
            for seller, price in ((US, 10), ("Shop A", 11))
        ]
        data_dir = write_tables(
            tmp_path / str(name_length), offer_history=history(offers)
        )
        shares_df = get_all_jobs()["cheapest_seller_share"](spark, data_dir)
        assert collect_sorted_rows(shares_df.collect()) == [
            (US, 4000, 4000, 4000, 1.0, 1.0),
            ("Shop A", 4000, 0, 0, 0.0, 2.0),
        ]
        peak_bytes.append(
            sum_peak_memory_bytes(shares_df._jdf.queryExecution().executedPlan())
        )
    assert 0 < peak_bytes[1] <= peak_bytes[0]


@pytest.mark.parametrize("group_rows", [1000, 3])
def test_seller_shares_treat_similar_product_names_as_distinct(
    spark, tmp_path, configure, group_rows
):
    configure({groups.GROUP_ROWS_SETTING: str(group_rows)})
    names = ["Caf\u00e9", "Cafe\u0301", "caf\u00e9", "Caf\u00e9 ", "", None]
    offers = [(name, 1, seller, 10) for name in names for seller in (US, "Shop A")] + [
        (names[0], 1, "Shop A", 13)
    ] * 2
    shares_df = get_all_jobs()["cheapest_seller_share"](
        spark, write_tables(tmp_path, offer_history=history(offers))
    )
    assert collect_sorted_rows(shares_df) == [
        (US, 5, 5, 1, 1.0, 1.0),
        ("Shop A", 5, 4, 0, 0.8, 1.2),
    ]
