"""Tests for job execution: table scans, Python UDF usage, and storage of intermediate results."""

import re
from types import SimpleNamespace

import pytest

from offerlens import scratch, session
from offerlens.actions import run_concurrently
from offerlens.operators import ranking
from offerlens.operators.ordering import with_row_number
from offerlens.operators.pages import join_page_responses
from offerlens.plans import fetching, steps
from offerlens.sources import folders
from offerlens.sources.tables import read_history, read_table
from tests.support import US, assert_same_rows, day, get_physical_plan, write_tables
from tests.support import history as history_rows

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def full_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def test_ranking_prunes_columns_and_pushes_down_seller_filter(spark, awkward_dir):
    plan = get_physical_plan(steps.our_product_ranks(spark, awkward_dir))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<product:string,offer_date:date,seller:string,price:double>"
    }
    assert "EqualNullSafe(seller,Our company)" in plan
    assert not re.search("Window|Python|Cartesian|NestedLoop", plan)


def test_each_body_is_parsed_once(spark, awkward_dir):
    assert (
        get_physical_plan(fetching.page_field_coverage(spark, awkward_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )
    for job in (fetching.search_results, fetching.search_price_audit):
        plan = get_physical_plan(job(spark, awkward_dir))
        assert plan.count("concat([, body") == 1 and "Python" not in plan


def test_page_bodies_are_neither_sorted_nor_shuffled(spark, awkward_dir, configure):
    def get_shuffled_or_sorted_columns(node):
        names = (
            [node.output().mkString(" ")]
            if re.search("Exchange|Sort|Window", node.nodeName())
            else []
        )
        children = map(node.children().apply, range(node.children().size()))
        return names + [
            name for child in children for name in get_shuffled_or_sorted_columns(child)
        ]

    results = []
    for conf in ({}, NO_BROADCAST_CONF):
        configure({"spark.sql.adaptive.enabled": "false"} | conf)
        pages_df = join_page_responses(
            *(
                read_table(spark, awkward_dir, name)
                for name in ("watch_urls", "page_responses")
            )
        )
        columns = " ".join(
            get_shuffled_or_sorted_columns(
                pages_df._jdf.queryExecution().executedPlan()
            )
        )
        assert "price_raw#" in columns and "body#" not in columns
        results.append(pages_df.toArrow())
    assert_same_rows(*results)


def test_rank_changes_push_down_date_filters_and_pre_aggregate_dense_dates(
    spark, tmp_path, configure
):
    configure(NO_BROADCAST_CONF)
    days_by_product = {f"Fan {i}": (7, 8, 9) for i in range(10)} | {"Pot": (1, 2)}
    rows = [
        (product, day_number, US, 10)
        for product, days in days_by_product.items()
        for day_number in days
    ]
    keys = [
        (product, day(day_number))
        for product, day_number, _, _ in rows
        if day_number != 7
    ]
    keys_df = spark.createDataFrame(keys, "product string, offer_date date")
    rows += [("Pot", 2, "Shop A", 9), ("Fan 0", 8, "Shop A", 9)]
    offers_df = read_history(
        spark, write_tables(tmp_path, offer_history=history_rows(rows))
    )

    plan = get_physical_plan(ranking.get_day_prices_for_keys(offers_df, keys_df))

    assert re.findall(r"In\(offer_date, \[(.*?)\]", plan) == [
        "2026-01-01,2026-01-02",
        "2026-01-08,2026-01-09",
    ]
    assert (
        "partial_sum"
        in plan[: plan.index("[2026-01-08,2026-01-09]")].rpartition("Exchange")[2]
    )
    assert_same_rows(
        ranking.rank_changes(offers_df),
        [("Pot", day(1), 1, day(2), 2), ("Fan 0", day(8), 2, day(9), 1)],
    )


def test_seller_ranking_reads_materialized_means(spark, awkward_dir):
    assert "offer_history" not in get_physical_plan(
        ranking.rank_sellers_by_day(read_history(spark, awkward_dir))
    )


def test_reading_a_table_does_not_modify_session_conf(spark, awkward_dir):
    new_session = spark.newSession()
    conf_before = new_session.conf.getAll
    read_history(new_session, awkward_dir).count()
    assert (
        new_session.conf.getAll == conf_before
        and not conf_before.keys() & session.JOB_SETTINGS.keys()
    )


def test_earlier_attempts_are_dropped_before_the_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(steps.response_scan(spark, awkward_dir)),
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.scratch_table(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_row_numbers_are_stable_after_losing_shuffle_outputs_and_cached_blocks(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_number(
        spark.range(5000).selectExpr("id * 7919 % 5000 as id"), ["id"]
    )
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(numbered_df, enumerate(range(5000), 1))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before = scratch.scratch_table(spark.range(1)).inputFiles()[0]
    with scratch.scratch_scope():
        inside = scratch.scratch_table(spark.range(1)).inputFiles()[0]
        [concurrent] = run_concurrently(
            spark, lambda: scratch.scratch_table(spark.range(1)).inputFiles()[0]
        )
    after = scratch.scratch_table(spark.range(1)).inputFiles()[0]
    assert [
        folders.exists(spark, file) for file in (before, inside, concurrent, after)
    ] == [True, False, False, True]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


def test_configure_session_preserves_user_settings(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "1",
        }
    )
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    session.configure_session(spark)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
