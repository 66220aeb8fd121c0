"""Unit tests for column expressions."""

import random
from datetime import date
from fractions import Fraction
from urllib.parse import quote_plus

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from offerlens.functions import dates, money, prices, text
from tests.awkward import PRODUCTS
from tests.brute_force import format_plain_decimal
from tests.support import at, day


def assert_function_results(spark, function, expected: dict):
    input_df = spark.createDataFrame(pa.table({"value": list(expected)}))
    results = input_df.select(function(col("value"))).toArrow().column(0).to_pylist()
    assert dict(zip(expected, results)) == expected


def test_german_prices_extracts_leftmost_match(spark):
    expected = {
        "ab 49,99 €": 49.99,
        "ab 1.299,00 €": 1299.0,
        "1.234.567,89 €": 1234567.89,
        "0,00 €": 0.0,
        "1299,00 €": 299.0,
        "Note 1,50 ab 49,99 €": 1.5,
        "€1,299.00": 1.29,
    }
    assert_function_results(
        spark,
        prices.german_prices,
        expected | dict.fromkeys(["49 €", "１２,５０ €", "", None]),
    )


def test_clean_prices_accepts_only_finite_decimals(spark):
    expected = {
        "€1,299.00": 1299.0,
        "$19.99": 19.99,
        "-€4.50": -4.5,
        "+7.50": 7.5,
        "12,99 €": 1299.0,
        "1.299,00€": 1.299,
        ".99": 0.99,
        "15.": 15.0,
        "1e2": 100.0,
        "\t24.50\n": 24.5,
    }
    non_numeric = [
        "EUR 12,99",
        "US $19.99",
        "Sold Out",
        "nan",
        "inf",
        "Infinity",
        "€",
        ".",
        "",
        None,
    ]
    malformed_numbers = [
        "12d",
        "7f",
        "0x1p3",
        "1_000",
        "1e999",
        "1.2.3",
        "12,99\u00a0€",
        "１２.５０",
        "1 2",
        "\x0112",
    ]
    assert_function_results(
        spark,
        prices.clean_prices,
        expected | dict.fromkeys(non_numeric + malformed_numbers),
    )


def test_locale_price_parsing_supports_decimal_comma_and_point(spark):
    amounts = {
        "1.299,00 €": 1299.0,
        "€1,299.00": 1299.0,
        "1 299,5\u00a0€": 1299.5,
        "$1,299": 1299.0,
        "12,- €": 12.0,
    }
    assert_function_results(
        spark, prices.locale_amount, amounts | {"€": None, None: None}
    )
    assert_function_results(
        spark,
        prices.currency_code,
        {
            "US $5 (€4)": "USD",
            "E U R 5": "EUR",
            "5 £": "GBP",
            "eur 5": None,
            None: None,
        },
    )


def test_price_text_returns_shortest_plain_decimal(spark):
    rng = random.Random(1)
    values = [
        20.0,
        49.9,
        0.0,
        -0.5,
        0.001,
        0.00025,
        1e7,
        12500000.75,
        -3e9,
        2e23,
        1e-12,
        0.1 + 0.2,
    ]
    values += [
        round(rng.uniform(-1, 1), rng.randrange(1, 9)) * 10.0 ** rng.randrange(-9, 15)
        for _ in range(200)
    ]
    assert_function_results(
        spark,
        prices.price_text,
        {value: format_plain_decimal(value) for value in values},
    )


def test_clean_dates_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2026-02-30",
        "2026-1",
        "2026-01-06 08:00",
        " 2026-01-06",
        "2026-01-06\n",
        "0000-01-01",
        "",
        None,
    ]
    assert_function_results(
        spark,
        dates.clean_dates,
        {"2026-01-06": day(6), "2024-02-29": date(2024, 2, 29)}
        | dict.fromkeys(invalid_dates),
    )


def test_day_hour_and_week_boundaries_use_utc(spark):
    assert_function_results(
        spark, dates.utc_date, {at(5, 23, 59, 59.5): day(5), at(6): day(6)}
    )
    assert_function_results(
        spark, dates.utc_hour, {at(5, 23, 59): at(5, 23), at(6): at(6)}
    )
    assert_function_results(
        spark, dates.week_start, {day(4): day(-2), day(5): day(5), day(6): day(5)}
    )
    expected = {
        at(4): True,
        at(5, 12): False,
        at(6, 23, 59, 59.999999): True,
        at(7): False,
    }
    assert_function_results(
        spark,
        lambda timestamp: dates.is_in_utc_dates(timestamp, [day(4), day(6)]),
        expected,
    )


def test_recipient_lists_drops_only_blank_entries(spark):
    expected = {
        " a@shop.example, ,b@shop.example,": ["a@shop.example", "b@shop.example"],
        "\tTeam <a@shop.example>\u00a0,a;b,a;b": [
            "Team <a@shop.example>",
            "a;b",
            "a;b",
        ],
    }
    assert_function_results(
        spark, text.recipient_lists, expected | {" , ": [], "": [], None: []}
    )


def test_form_encode_matches_quote_plus(spark):
    texts = [*PRODUCTS, "".join(map(chr, range(1, 128))), "%7E %2A"]
    assert_function_results(
        spark, text.form_encode, {value: quote_plus(value) for value in texts}
    )


def test_tokens_are_distinct_alphanumeric_sequences(spark):
    expected = {
        "Größe XL, xl 1,7l": ["größe", "xl", "1", "7l"],
        "a_b ½ 新品": ["a", "b", "新品"],
        "★": [],
    }
    assert_function_results(spark, text.tokens, expected)


def test_canonical_url_normalizes_and_drops_tracking_params(spark):
    expected = {
        " HTTPS://Shop.example/Item?utm_source=mail&ref=1#top\n": "https://shop.example/Item",
        "http://shop.example?size=2&&colour=red&refill=1": "http://shop.example?colour=red&refill=1&size=2",
    }
    assert_function_results(
        spark,
        text.canonical_url,
        expected | dict.fromkeys(["see https://shop.example", "https://a b", "", None]),
    )


def test_seller_key_ignores_case_punctuation_and_legal_suffix(spark):
    name_variants = dict.fromkeys(
        ["Groß-Markt", "GROSS MARKT GmbH & Co. KG", " großmarkt ltd."], "grossmarkt"
    )
    assert_function_results(
        spark,
        text.seller_key,
        name_variants | {"AG": "ag", "Co Bag": "cobag", "★": "", None: None},
    )


def test_round_cents_matches_numpy(spark):
    values = [
        1.015,
        0.125,
        0.135,
        -0.125,
        2.675,
        *np.random.default_rng(1).uniform(-50, 2000, 300).round(3).tolist(),
    ]
    assert_function_results(
        spark, money.round_cents, {value: float(np.round(value, 2)) for value in values}
    )


def test_cents_below_is_strictly_less_than_price(spark):
    assert_function_results(
        spark,
        money.cents_below,
        {19.99: 1998, 19.991: 1999, 19.989: 1998, 0.07: 6, 0.005: 0, 1.1: 109},
    )


def test_means_match_exact_arithmetic(spark):
    rng = random.Random(2)
    groups = [
        [1999] * 3,
        [1999],
        [10, 20],
        [15],
        [1, 2],
        [2, 3],
        [-151, 50, 50],
        [-17],
        [4006381333931_00] * 5000,
    ]
    groups += [
        [rng.choice([49, 50, 51, 149, -150]) for _ in range(rng.randrange(1, 8))]
        for _ in range(400)
    ]
    rows = [
        {"group": group_id, "price": cents / 100}
        for group_id, group in enumerate(groups)
        for cents in group
    ]
    price = col("price")
    offers = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(7)
    means = offers.groupBy("group").agg(
        money.exact_mean(price), money.mean_to_cents(money.sum_prices(price))
    )
    mean_by_exact_cents = {}
    for group_id, mean, rounded_mean in means.collect():
        exact_cents = Fraction(sum(groups[group_id]), len(groups[group_id]))
        assert rounded_mean == round(exact_cents) / 100
        assert mean_by_exact_cents.setdefault(exact_cents, mean) == mean
    assert [
        mean_by_exact_cents[exact] for exact in sorted(mean_by_exact_cents)
    ] == sorted(set(mean_by_exact_cents.values()))
