"""Generators for small input tables dominated by edge cases. All names, pages and addresses are synthetic."""

import json
import random

from tests.support import US, at, day

PRODUCTS = [
    "Kettle Steel 1,7 l",
    "kettle steel 1,7 L",
    "Steel Kettle 1,7 l NEU",
    " Kettle Steel 1,7 l",
    "Lamp Größe XL grün",
    "Lamp Gro\u0308ße XL grün",
    'Mixer "Pro", 2*3 ~ A\\B',
    "Toaster\nTwo slots",
    "🔥 Fan",
    "Ａ Fan",
    "★",
    "",
    "N/A",
    "NA",
]
SELLERS = [
    US,
    "our company",
    "Idealo marketplace",
    "Ebay",
    "Shop A",
    "Shop B, Ltd",
    "Ärger & Co",
    "🔥",
    "",
    "N/A",
]
PRICES = [
    19.99,
    19.99,
    19.99,
    19.98,
    20.0,
    20.01,
    18.5,
    17.0,
    21.37,
    0.1,
    0.2,
    0.15,
    0.005,
    0.0,
    -3.5,
    1999.0,
    1.015,
]
PRICE_TEXTS = [
    *(
        "19.99",
        "€19.99",
        "$20.01",
        "18.5",
        "€1,299.00",
        "12,99 €",
        "1.299,00€",
        "\t24.50\n",
        ".99",
        "15.",
        "1e2",
    ),
    *(
        "-€4.50",
        "Sold Out",
        "Sold Out",
        "Sold Out",
        "EUR 12,99",
        "12,99\u00a0€",
        "£7",
        "12d",
        "nan",
        "1e999",
        "",
        None,
    ),
]
BAD_DATES = [
    None,
    "",
    "2026-02-30",
    "29.12.2025",
    "2025-12-29 08:00:00",
    " 2025-12-29",
    "2025-12-29\n",
    "Date",
]
SHOPS = ["amazon", "ebay"]
URLS = [f"https://shop.example/{number}" for number in range(9)] + [
    " https://shop.example/0",
    'see "note"\nbelow',
    "",
]
SNIPPETS = [
    "ab 18,00 €",
    "1.299,00\u00a0€",
    "1299,00€",
    "Note 1,50 ab 49,99 €",
    "ab 18 €",
    "0,00 €",
    "9,99",
    None,
]
LINKS = [
    "https://www.vergleich.example/p",
    "https://www.vergleich.example/q",
    "https://VERGLEICH.example/",
    None,
]
BROKEN_JSON = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "<html>",
    '{"organic_results": null}',
    '{"organic_results": [',
    "{} x",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table."""
    rng = random.Random(seed)
    return {
        "product_catalog": _generate_catalog(rng),
        "watch_urls": [
            (3 * i, rng.choice(SHOPS), _choice_or_null(rng, URLS)) for i in range(40)
        ],
        "search_responses": _generate_search_responses(rng),
        "page_responses": _generate_page_responses(rng),
        "raw_offers": _generate_raw_offers(rng),
        "offer_history": _generate_history(rng),
        "title_labels": [
            (
                i,
                rng.choice(PRODUCTS),
                rng.choice(PRODUCTS),
                _choice_or_null(rng, [True, False]),
            )
            for i in range(40)
        ],
        "alert_settings": [
            (1, None, "alerts@shop.example", "a@shop.example"),
            (2, US, None, " a@shop.example, ,\u00a0b@shop.example\t,a@shop.example,"),
            (3, US, "alerts@shop.example", " , "),
            (4, US, "alerts@shop.example", None),
            (5, "Ebay", "alerts@shop.example", "c@shop.example"),
            (6, "", "alerts@shop.example", "d@shop.example"),
            (7, "Nobody", "alerts@shop.example", "e@shop.example"),
        ],
    }


def _choice_or_null(rng, values):
    return None if rng.random() < 0.06 else rng.choice(values)


def _random_seller(rng):
    return US if rng.random() < 0.2 else _choice_or_null(rng, SELLERS)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows)
    return rows


def _generate_attempt(rng, body):
    status = rng.choice([200] * 9 + [429, 500, None])
    error = "timed out" if rng.random() < 0.12 else None
    return (
        status,
        body,
        error,
        at(
            rng.choice([4, 5, 6]),
            rng.choice([0, 23]),
            15 * rng.randrange(4),
            rng.randrange(2),
        ),
    )


def _generate_catalog(rng):
    prices = [*PRICES, float("nan"), 12500000.0, 0.00025]
    return [
        (
            2 * i,
            _choice_or_null(rng, PRODUCTS[::2] + PRODUCTS[-5:]),
            _choice_or_null(rng, ["https://www.vergleich.example/p", ""]),
            _choice_or_null(rng, prices),
            rng.choice(["kitchen", "lighting", "", None]),
        )
        for i in range(30)
    ]


def _generate_search_responses(rng):
    def generate_body():
        if rng.random() < 0.25:
            return rng.choice(BROKEN_JSON)
        entries = [
            {"link": rng.choice(LINKS), "snippet": rng.choice(SNIPPETS)}
            for _ in range(rng.randrange(5))
        ]
        entries += rng.choice([[], [], [None], [{}]])
        ad = {"link": LINKS[0], "snippet": "5,00 €"}
        return json.dumps(
            {"ads": [ad], "organic_results": entries}, ensure_ascii=rng.random() < 0.5
        )

    search_texts = [f"site:vergleich.example {product}" for product in PRODUCTS[:-1]]
    return _with_duplicates(
        rng,
        [
            (i, rng.choice(search_texts), *_generate_attempt(rng, generate_body()))
            for i in range(120)
        ],
    )


def _generate_page_responses(rng):
    def generate_body():
        title = rng.choice(PRODUCTS)
        seller = rng.choice(SELLERS)
        price = rng.choice(PRICE_TEXTS) or ""
        parts = [
            f'<h1 class="x-item-title__mainTitle"><SPAN ID=productTitle> {title} </h1>',
            f"<div><a id='sellerProfileTriggerId'><span class='ux-textspans--BOLD ux-textspans'>{seller}</div>",
            f'<div class="x-price-primary"><span class="a aok-offscreen">&nbsp;{price}</span></div>',
        ]
        return (
            None
            if rng.random() < 0.05
            else "".join(part for part in parts if rng.random() < 0.9)
        )

    fetched_urls = URLS[2:] + ["https://shop.example/unlisted"]
    rows = [
        (
            i,
            rng.choice(SHOPS),
            rng.choice(fetched_urls),
            *_generate_attempt(rng, generate_body()),
        )
        for i in range(150)
    ]
    return _with_duplicates(rng, rows)


def _generate_raw_offers(rng):
    rows = [
        (
            5 * i,
            rng.choice(["amazon", "amazon", "ebay", "catalog"]),
            _choice_or_null(rng, PRODUCTS),
            (
                rng.choice(BAD_DATES)
                if rng.random() < 0.08
                else day(rng.randrange(-3, 4)).isoformat()
            ),
            _random_seller(rng),
            rng.choice(PRICE_TEXTS),
            at(rng.randrange(5), rng.choice([0, 12, 23]), 30),
        )
        for i in range(1500)
    ]
    near_tie_offers = [
        (US, "100"),
        (US, "100.01"),
        ("Shop A", "85"),
        ("Ebay", "85.005"),
        ("N/A", "90"),
        (None, "95"),
    ]
    rows += [
        (-i, "ebay", "Pot", "2026-01-01", *offer, at(1))
        for i, offer in enumerate(near_tie_offers, 1)
    ]
    return _with_duplicates(rng, rows)


def _generate_history(rng):
    """Generate history with gaps of up to two months, one date with only our offers, and one after the run date."""
    day_offsets = [
        -130,
        -64,
        -63,
        -31,
        -30,
        *range(-20, -11),
        -8,
        -7,
        -5,
        -4,
        -3,
        -2,
        -1,
        0,
        1,
        7,
    ]
    offers = [
        (_choice_or_null(rng, PRODUCTS), rng.choice(day_offsets), _random_seller(rng))
        for _ in range(2200)
    ]
    offers += [(product, -10, US) for product in PRODUCTS]
    offers += [
        ("Rival only", offset, seller)
        for offset in (0, 1, 7)
        for seller in SELLERS[2:5]
    ]
    offers += [
        ("Ours only", -1, US),
        ("Ours only", 0, US),
        ("Once", 0, US),
        ("Once", 0, "Small shop"),
    ]
    rows = [
        (
            3 * offer_id,
            rng.choice(["amazon", "ebay", "catalog"]),
            product,
            day(offset),
            seller,
            19.99 if rng.random() < 0.5 else rng.choice(PRICES),
            at(offset + rng.choice([0, 0, 0, 1, 5]), rng.choice([0, 23]), 30),
        )
        for offer_id, (product, offset, seller) in enumerate(offers)
    ]
    falling_prices = zip(
        day_offsets[3:], [60, 59, 58, 57, 57, 56, 60, 59, 58, 0.05, 58, 57, 56, 55, 54]
    )
    for i, (offset, price) in enumerate(falling_prices):
        rows.append(
            (
                -1 - i,
                "amazon",
                "Fought over",
                day(offset),
                SELLERS[i % 3],
                float(price),
                at(offset),
            )
        )
    rng.shuffle(rows)
    return rows
