"""Tests for collecting offers from stored search and page responses. All responses are synthetic."""

import json
from collections import Counter, defaultdict

import pytest

from offerlens.plans import collection, fetching, streams
from offerlens.plans.sql import get_statement
from offerlens.sources import folders
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    day,
    get_parquet_mtimes,
    load,
    read_csv,
    run_sql,
    write_tables,
)

INPUT_TABLES = ["product_catalog", "search_responses", "watch_urls", "page_responses"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_search_uses_first_hit_and_drops_our_offer_on_failure(spark, tmp_path):
    def build_body(*entries):
        return json.dumps(
            {
                "organic_results": [
                    dict(zip(("link", "snippet"), entry)) for entry in entries
                ]
            }
        )

    url = "https://prices.example/p"
    searches = {
        "Kettle": (
            200,
            build_body(
                ("https://other.example", "9,99 €"),
                (url, "ab 18,00 €"),
                (url, "ab 5,00 €"),
            ),
        ),
        "Lamp": (200, build_body((url, "ab 18 €"), (url, "ab 17,00 €"))),
        "Mixer": (200, build_body((url,), (url, "19,50 €"))),
        "Whisk": (
            200,
            json.dumps({"organic_results": [7, {"link": url, "snippet": "3,00 €"}]}),
        ),
        "Toaster": (200, "{}"),
        "Grill": (200, '{"organic_results": {"link": "no list"}, "more": [1]}'),
        "Fan": (429, "{}"),
        "Iron": (200, "{bad"),
    }
    catalog = [
        (catalog_id, name, url, 20.0, None)
        for catalog_id, name in enumerate([*searches, "Radio"])
    ]
    responses = [
        (1, f"site:prices.example {name}", *response, None, at(9))
        for name, response in searches.items()
    ]
    data_dir = write_tables(
        tmp_path / "in", product_catalog=catalog, search_responses=responses
    )

    out_dir = tmp_path / "out"
    collection.collect_search_offers(
        spark,
        data_dir,
        str(out_dir),
        run_date=day(9),
        site="prices.example",
        our_seller="We",
    )

    expected_prices = {"Kettle": "18.0", "Mixer": "19.5", "Whisk": "3.0"}
    expected = [
        (name, "2026-01-09", "Idealo marketplace", price)
        for name, price in expected_prices.items()
    ]
    expected += [
        (name, "2026-01-09", "We", "20.0")
        for name in [*expected_prices, "Lamp", "Toaster", "Grill"]
    ]
    headers, rows = read_csv(out_dir / "offers_csv")
    assert headers == {("Product", "Date", "Seller", "Price")}
    assert sorted(rows) == sorted(expected)
    rejected_df = spark.read.parquet(str(out_dir / "rejected_requests")).select(
        "request_id", "reason"
    )
    assert_same_rows(
        rejected_df, [(6, "bad_status"), (7, "bad_json"), (8, "no_response")]
    )


def test_body_other_than_single_json_object_is_bad_json(spark, tmp_path):
    bodies = [
        "{}",
        " {} ",
        "{},{}]",
        "{},{}] junk",
        '{},{"end_of_body":""}]',
        "{} {}",
        "{},{}",
        "[{}]",
        "null",
        "",
    ]
    catalog = [
        (catalog_id, str(catalog_id), "url", 1.0, None)
        for catalog_id in range(len(bodies))
    ]
    responses = [
        (n, f"site:vergleich.example {n}", 200, body, None, at(6))
        for n, body in enumerate(bodies)
    ]
    data_dir = write_tables(
        tmp_path, product_catalog=catalog, search_responses=responses
    )
    outcomes_df = fetching.request_outcomes(spark, data_dir)
    assert_same_rows(
        outcomes_df.select("request_id", "outcome"),
        enumerate(["usable"] * 2 + ["bad_json"] * 8),
    )


def test_jobs_handle_5000_digit_html_character_reference(spark, tmp_path):
    body = f'<h1 class="x-item-title__mainTitle"><span id="productTitle">Fan&#{"1" * 5000};</span></h1>'
    urls = [(1, "amazon", "url"), (2, "ebay", "url")]
    data_dir = write_tables(
        tmp_path,
        watch_urls=urls,
        page_responses=[(*url, 200, body, None, at(6)) for url in urls],
    )
    expected_counts = {
        collection.collect_amazon_offers: 1,
        collection.collect_ebay_offers: 1,
        streams.stream_page_offers: 2,
    }
    for job, n_offers in expected_counts.items():
        assert_same_rows(
            job(spark, data_dir).select("product"), [("Fan\ufffd",)] * n_offers
        )


@pytest.mark.parametrize("channel", ["amazon", "ebay"])
def test_every_watched_url_yields_an_offer_or_is_rejected(
    spark, data_dir, tmp_path, channel
):
    offers_df = getattr(collection, f"collect_{channel}_offers")(
        spark, data_dir, str(tmp_path)
    )

    expected = brute_force.expected_page_offers(
        channel, load(data_dir, "watch_urls"), load(data_dir, "page_responses")
    )
    assert_same_rows(
        offers_df, [(*offer[:2], day(6), *offer[2:]) for offer in expected]
    )
    rejected_sql = f"FROM ({get_statement('request_outcomes')}) WHERE channel = '{channel}' AND outcome <> 'usable'"
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_requests")).select(
        "request_id", "reason"
    )
    assert_same_rows(
        rejected_df, run_sql(data_dir, f"SELECT request_id, outcome {rejected_sql}")
    )


def test_snapshot_is_numbered_and_exported_in_order(
    spark, data_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    snapshot_df = collection.offer_snapshot(spark, data_dir, str(tmp_path))

    offers = brute_force.expected_snapshot(
        *(load(data_dir, name) for name in INPUT_TABLES)
    )
    expected = [(*offer[:3], "2026-01-06", *offer[3:]) for offer in offers]
    assert snapshot_df.columns == [
        "row_id",
        "channel",
        "product",
        "date_raw",
        "seller",
        "price_raw",
    ]
    assert_same_rows(snapshot_df, expected)
    assert read_csv(tmp_path / "offers_csv")[1] == [row[2:] for row in expected]


def test_rerun_overwrites_previous_snapshot(spark, awkward_dir, empty_dir, tmp_path):
    initial_df = collection.offer_snapshot(
        spark, awkward_dir, str(tmp_path), catalog_name="products"
    )
    assert spark.table("products").count() == initial_df.count() > 0

    assert (
        collection.offer_snapshot(
            spark, empty_dir, str(tmp_path), catalog_name="products"
        ).count()
        == 0
    )
    assert spark.table("products").count() == 0
    assert read_csv(tmp_path / "offers_csv") == (
        {("Product", "Date", "Seller", "Price")},
        [],
    )


def test_backfill_skips_completed_dates_and_reprocesses_incomplete_date(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_mark = folders.mark

    def fail_before_second_marker(session, path):
        if path.endswith("2026-01-05"):
            raise InterruptedError
        original_mark(session, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "mark", fail_before_second_marker)
        collection.catch_up_missed_runs(
            spark, awkward_dir, str(tmp_path), dates_per_step=1
        )
    completed_mtimes = get_parquet_mtimes(
        tmp_path / "snapshots" / "run_date=2026-01-04"
    )

    snapshots_df = collection.catch_up_missed_runs(spark, awkward_dir, str(tmp_path))

    assert (
        completed_mtimes
        and get_parquet_mtimes(tmp_path / "snapshots" / "run_date=2026-01-04")
        == completed_mtimes
    )
    catalog, searches, urls, pages = (load(awkward_dir, name) for name in INPUT_TABLES)
    expected = []
    for run_date in map(day, (4, 5, 6)):
        run_searches, run_pages = (
            [row for row in rows if row["fetched_at"].date() == run_date]
            for rows in (searches, pages)
        )
        expected += [
            (run_date, *offer)
            for offer in brute_force.expected_snapshot(
                catalog, run_searches, urls, run_pages
            )
        ]
    assert_same_rows(snapshots_df, expected)


def test_backfill_without_responses_returns_no_rows(spark, empty_dir):
    assert collection.catch_up_missed_runs(spark, empty_dir).count() == 0


def test_field_coverage_counts_each_successful_response_once(spark, data_dir):
    counts = defaultdict(Counter)
    for page in {
        row["response_id"]: row for row in load(data_dir, "page_responses")
    }.values():
        if page["http_status"] == 200 and page["fetch_error"] is None:
            product, _, price = brute_force.parse_page_offer(
                page["channel"], page["body"]
            )
            increments = {
                "pages": 1,
                "title": int(product in ("N/A", "")),
                "price": int(price in ("Sold Out", "")),
            }
            counts[page["channel"], page["fetched_at"].date()].update(increments)
    expected, rates = [], {}
    for (channel, fetch_date), count in sorted(counts.items()):
        prev_rate, rates[channel] = rates.get(channel), count["price"] / count["pages"]
        expected.append(
            (channel, fetch_date, *count.values(), rates[channel], prev_rate)
        )
    assert_same_rows(fetching.page_field_coverage(spark, data_dir), expected)


def test_ebay_shop_directory_aggregates_pages_by_shop(spark, data_dir):
    pages_by_shop = defaultdict(list)
    for page in {
        row["response_id"]: row for row in load(data_dir, "page_responses")
    }.values():
        if page["channel"] == "ebay" and page["fetch_error"] is None:
            shop = brute_force.ParsedPage(page["body"]).text(
                {"span", ".ux-textspans", ".ux-textspans--BOLD"}, None
            )
            pages_by_shop[shop or "Ebay"].append(page)
    expected = [
        (
            shop,
            len(pages),
            len({page["url"] for page in pages}),
            max(page["fetched_at"] for page in pages),
        )
        for shop, pages in pages_by_shop.items()
    ]
    assert_same_rows(fetching.ebay_shop_directory(spark, data_dir), expected)
