"""Tests for recovering offers from new page layouts with extraction rules learned from old-layout offers."""

from collections import Counter

from pyspark.sql.functions import col, crc32

from offerlens.functions.dates import utc_date
from offerlens.functions.text import strip, remove_whitespace
from offerlens.models import field_recovery, relaunch
from offerlens.operators.joins import BROADCAST_BYTES_SETTING
from offerlens.operators.pages import LAYOUTS_WITH_SHOPS
from offerlens.plans.predictions import relaunch_offer_recovery
from offerlens.sources.tables import read_table
from tests.support import assert_same_rows, at, get_physical_plan, write_tables


def test_recovery_handles_reordered_labels_dynamic_classes_and_other_product_cards(
    spark, tmp_path
):
    # Synthetic pages. The last two URLs have no old-layout page, and the last one is sold out.
    old_layout = '<span id="productTitle">{}</span><a id="sellerProfileTriggerId">{}</a><span class="aok-offscreen">{}'
    pages, expected = [], []
    for i in range(8):
        offer = f"Kettle {i}", f"Shop {i}", f"€{i}.99" if i < 7 else None
        details = [
            f"<dt>Seller</dt><dd>{offer[1]}</dd>",
            "<dt>Shipping</dt><dd>€4.90</dd>",
        ]
        details += [f"<dt>Price</dt><dd><b>€{i}</b><sup>.99</sup></dd>"] * bool(
            offer[2]
        )
        names_by_class = {"top": offer[0], "more": "Pot"}
        cards = [
            f'<p class="{css_class}"><b class="name x{i}">{name}</b></p>'
            for css_class, name in names_by_class.items()
        ]
        order = slice(None, None, (-1) ** i)
        new_html = f"<main>{''.join(cards[order])}<dl>{''.join(details[order])}</dl>"
        for response_id, body in [
            (i, new_html),
            *[(100 + i, old_layout.format(*offer))] * (i < 6),
        ]:
            pages.append((response_id, "amazon", str(i), 200, body, None, at(7)))
            expected.append((response_id, *offer))
    recovered = relaunch_offer_recovery(
        spark, write_tables(tmp_path, relaunch_responses=pages * 2)
    )
    assert_same_rows(recovered.select("response_id", *field_recovery.FIELDS), expected)


def test_unusually_long_title_is_recovered_without_truncation(spark, tmp_path):
    # Synthetic pages. The long title never appears in the old layout.
    old_layout = '<span id="productTitle">{}</span><a id="sellerProfileTriggerId">{}</a><span class="aok-offscreen">{}'
    new_layout = '<main><h2 class="name">{}</h2><p class="by"><em>{}</em></p><div class="buy"><b>{}'
    pages, expected = [], []
    for i in range(7):
        offer = f"Kettle {i}" + " größer" * 500 * (i == 6), f"Shop {i}", f"€{i}.99"
        for response_id, layout in [
            (i, new_layout),
            *[(100 + i, old_layout)] * (i < 6),
        ]:
            pages.append(
                (response_id, "amazon", str(i), 200, layout.format(*offer), None, at(7))
            )
            expected.append((response_id, *offer))
    recovered = relaunch_offer_recovery(
        spark, write_tables(tmp_path, relaunch_responses=pages)
    )
    assert_same_rows(recovered.select("response_id", *field_recovery.FIELDS), expected)


def test_learns_rule_from_label_longer_than_any_field(spark, tmp_path):
    # Synthetic pages. Only the label distinguishes the seller from the carrier.
    shared_html = (
        '<span id="productTitle">Kettle</span><span class="aok-offscreen">€1.99</span>'
    )
    pages, expected = [], []
    for i in range(8):
        seller = f"Shop {i}"
        details = [
            f"<dt>{'Sold by ' * 30}</dt><dd>{seller}</dd>",
            f"<dt>{'Sent by ' * 30}</dt><dd>Post</dd>",
        ]
        new_html = f"<dl>{''.join(details[:: (-1) ** i])}</dl>"
        old_html = f'<a id="sellerProfileTriggerId">{seller}</a>'
        for response_id, body in [(i, new_html), *[(100 + i, old_html)] * (i < 6)]:
            pages.append(
                (response_id, "amazon", str(i), 200, shared_html + body, None, at(7))
            )
            expected.append((response_id, seller))
    recovered = relaunch_offer_recovery(
        spark, write_tables(tmp_path, relaunch_responses=pages)
    )
    assert_same_rows(recovered.select("response_id", "seller"), expected)


def test_recovers_moved_fields_for_held_out_sample_urls(spark, sample_dir):
    pages = field_recovery.parse_pages(
        read_table(spark, sample_dir, "relaunch_responses"), LAYOUTS_WITH_SHOPS
    )
    is_held_out = crc32("url") % 3 == 0
    recovered = relaunch.apply_rules(
        pages.filter(is_held_out),
        relaunch.learn_rules(pages.filter(~is_held_out), 3, 0.8),
    )
    recovered_with_date = recovered.withColumn(
        "fetch_date", utc_date(col("fetched_at"))
    )
    match_counts = Counter(
        "".join((row[field] or "").split()) == "".join(row.known[field].split())
        for row in recovered_with_date.join(
            relaunch.get_known_offers(pages), ["channel", "url", "fetch_date"]
        ).collect()
        for field, source_col in field_recovery.FIELDS.items()
        if row[source_col] != field_recovery.LAYOUT
    )
    assert (
        match_counts.total() > 150 and match_counts[True] >= 0.9 * match_counts.total()
    ), match_counts


def test_empty_input_returns_no_offers(spark, empty_dir):
    assert relaunch_offer_recovery(spark, empty_dir).collect() == []


def test_explode_rules_avoids_higher_order_functions(spark):
    rows = [("p#a.b > i.c[2]", "main", 3, "Price"), ("html", "", 0, None)]
    rules = relaunch._explode_rules(
        spark.createDataFrame(
            rows, "location string, outer string, place int, label string"
        )
    )
    contexts = [
        "[2] in p",
        "[2] in p#a",
        "[2] in p.b",
        "[2] under main",
        " after Price",
    ]
    expected = [
        selector + context for selector in ("i", "i.c") for context in contexts
    ] + ["html in ", "html under ", "html after"]
    assert_same_rows(rules.select("rule"), zip(expected))
    assert "lambdafunction" not in get_physical_plan(rules)


def test_candidates_are_prefiltered_by_hash_when_rules_exceed_broadcast_limit(
    spark, tmp_path, configure
):
    # Synthetic page.
    page = 1, "amazon", "url", 200, "<dl><dt>Seller</dt><dd>Shop</dd></dl>", None, at(7)
    responses = read_table(
        spark, write_tables(tmp_path, relaunch_responses=[page]), "relaunch_responses"
    )
    schema = "channel string, rule string, field string, precision double"
    rules = spark.createDataFrame(
        [("amazon", "dd after Seller", "seller", 0.9)], schema
    )
    configure({BROADCAST_BYTES_SETTING: "20"})
    recovered = relaunch.apply_rules(field_recovery.parse_pages(responses), rules)
    assert "xxhash64" in get_physical_plan(recovered)
    assert_same_rows(
        recovered.select("seller", "seller_source"), [("Shop", "dd after Seller")]
    )


def test_strip_handles_all_whitespace_characters(spark):
    characters = spark.createDataFrame(
        [(chr(code_point),) for code_point in range(0xD800)], "text string"
    )
    assert (
        characters.filter(strip(col("text")) != remove_whitespace(col("text"))).count()
        == 0
    )
