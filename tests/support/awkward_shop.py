"""Synthetic retail dataset covering edge cases. All names, addresses and bad records are fictional.

The data is skewed: one customer, one order, one product and one feed line each account for about
a third of their table's rows.
"""

import csv
import io
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from tillwise.operators.parsing import EXPECTED_HEADER

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    'say "hi"',
    '"',
    "a,b",
    "back\\slash\\",
    "#1",
    "two\nlines",
    "cr\r\n",
]
# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
PRODUCT_NAMES = [*EDGE_CASE_TEXTS, "Mug", "mug", "Mug ", "～", "\U0001f9f8", "x" * 3000]
PRODUCT_NAMES += [f"Item {i}" for i in range(14)]
CUSTOMER_IDS = [f"C{i}" for i in range(130)] + EDGE_CASE_TEXTS + ["c1", "C1 "]
REGIONS = ["Norvale", "Norvale", "Estmere", "Isles & Capes", "norvale", "Å", ""]
CATEGORIES = ["Garden", "Garden", "Garden", "Décor", "Tools, Hardware", "garden", ""]
MAX_AMOUNT = Decimal("9999999999.99")
START_DATE = date(2022, 11, 20)

MALFORMED_LINES = [
    "",
    EXPECTED_HEADER,
    EXPECTED_HEADER.upper(),
    "," * 11,
    "junk " * 4000,
    '"' * 5001,
    'X1,2024-01-05,C1,Norvale,"Open quote,Garden,1.00,1,0,1.00,0,1.00',
    'X1,2024-01-05,C1,Norvale,"Mug"s,Garden,1.00,1,0,1.00,0,1.00',
    'X1,2024-01-05,C1,Norvale,"",Garden,1.00,1,0,1.00,0,1.00',
    "X1,2023-02-29,C1,Norvale,Mug,Garden,1.00,1,0,1.00,0,1.00",
    "X1,2024-01-05,C1,Norvale,Mug,Garden,1.00,2147483648,0,1.00,0,1.00",
    'X1,2024-01-05,C1,Norvale,Mug,Garden,1.00,1,0,1.00,0,"41,30"',
    "X1,2024-01-05,C1,Norvale,Mug,Garden,1.005,1,0,1.00,0,1.00",
    "X1,2024-01-05,C1,Norvale,Mug,Garden,1.00,1,0,1.00,0,1.00,extra",
    'X2,"2024-01-05",C1,Norvale,5" nail,Garden,"007.5",-0,999.99,-9999999999.99,0,1',
]

FILTERS = [
    (1, "All", None, None, None, None, None),
    (2, "Leap day on", date(2024, 2, 29), date(2025, 3, 31), None, None, 3),
    (3, "Swapped", date(2025, 1, 1), date(2024, 1, 1), None, None, 0),
    (4, "Half a range", None, date(2023, 1, 1), ["Norvale"], None, 99),
    (5, "No regions", None, None, [], None, -1),
    (6, "No categories", None, None, None, [], 1),
    (7, "Only null", None, None, [None], None, 6),
    (
        8,
        "Pasted",
        None,
        None,
        ["Å", "Å", None, "Atlantis"],
        ["Garden", None, "Garden"],
        2,
    ),
    (9, "Empty text", None, None, [""], ["", "garden"], 5),
    (-(2**62), "Part months", date(2023, 3, 15), date(2025, 8, 10), None, ["Décor"], 4),
    (2**62, "One day", date(2024, 2, 29), date(2024, 2, 29), None, None, 6),
]


def tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = Random(7)
    orders = _generate_orders(rng)
    feed = _generate_feed(rng, orders)
    return {
        "shop_customers": _generate_customers(rng),
        "shop_products": _generate_products(),
        "shop_orders": orders,
        "order_items": _generate_items(rng, orders),
        "order_feed": feed,
        "legacy_lines": [
            (i, *line[2:10], line[11], line[13]) for i, line in enumerate(feed[:80])
        ],
        "export_lines": _generate_export_lines(rng),
        "report_filters": FILTERS,
        **_generate_warehouse(),
    }


def _skewed_choice(rng: Random, choices: list) -> object:
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _random_date(rng: Random) -> date:
    return START_DATE + timedelta(days=rng.randrange(1135))


def _random_amounts(rng: Random) -> tuple:
    """Return a random price, quantity, discount rate, and gross, discount and net amounts.

    Cardinality is kept low so that aggregated totals produce ties.
    """
    price = Decimal(rng.choice(["0.00", "10.00", "10.00", "24.90"]))
    quantity = rng.choice([-1, 0, 1, 1, 1, 1, 2, 3])
    discount_rate = Decimal(rng.choice(["0.00", "0.00", "0.00", "0.05", "1.00"]))
    gross = price * quantity
    discount = (gross * discount_rate).quantize(Decimal("0.01"), ROUND_HALF_UP)
    discount_error = Decimal("0.01") if rng.random() < 0.03 else 0
    return (
        price,
        quantity,
        discount_rate,
        gross,
        discount + discount_error,
        gross - discount,
    )


def _generate_customers(rng: Random) -> list[tuple]:
    emails = [None, "", "shared@example.org", ' Odd,"Name"@example.org']
    customers = [
        (
            customer_id,
            f"Name of {customer_id}",
            rng.choice(emails),
            rng.choice(REGIONS),
            _random_date(rng),
        )
        for customer_id in CUSTOMER_IDS
        if customer_id not in ("C5", "C6")
    ]
    return [*customers, ("never buys", "Nobody", None, "Quiet Shore", date(2030, 1, 1))]


def _generate_products() -> list[tuple]:
    prices = [Decimal("24.90"), Decimal("0.00"), MAX_AMOUNT]
    return [
        (i * 3 - 4, name, CATEGORIES[i % len(CATEGORIES)], prices[i % len(prices)])
        for i, name in enumerate(PRODUCT_NAMES)
    ] + [(500, "Never sold", "Unsold", Decimal("1.00"))]


def _generate_orders(rng: Random) -> list[tuple]:
    order_ids = [f"O{i}" for i in range(900)] + EDGE_CASE_TEXTS
    random_orders = [
        (order_id, _skewed_choice(rng, CUSTOMER_IDS), _random_date(rng))
        for order_id in order_ids
    ]
    return [
        *random_orders,
        ("leap", "C1", date(2024, 2, 29)),
        ("minus one", "owes one", date(2024, 6, 1)),
        ("almost minus one", "owes less", date(2025, 6, 1)),
        ("huge", "C2", date(2025, 12, 31)),
        ("no lines", "C3", date(2026, 1, 9)),
    ]


def _generate_items(rng: Random, orders: list[tuple]) -> list[tuple]:
    order_ids = [order[0] for order in orders[:-4]] + ["unknown order"]
    product_ids = [product[0] for product in _generate_products()[:-1]] + [9999]
    lines = [
        (
            _skewed_choice(rng, order_ids),
            _skewed_choice(rng, product_ids),
            *_random_amounts(rng)[1:],
        )
        for _ in range(3600)
    ]
    zero, product_id = Decimal(0), product_ids[2]
    lines += [
        ("leap", product_id, 1, zero, Decimal("1234.50"), zero, Decimal("1234.50")),
        ("minus one", product_id, -1, zero, Decimal(-1), zero, Decimal(-1)),
        (
            "almost minus one",
            product_id,
            -1,
            zero,
            Decimal("-0.99"),
            zero,
            Decimal("-0.99"),
        ),
        (
            "huge",
            product_id,
            2**31 - 1,
            Decimal("999.99"),
            MAX_AMOUNT,
            -MAX_AMOUNT,
            Decimal(65536),
        ),
        ("huge", product_id, 2**31 - 1, zero, MAX_AMOUNT, zero, zero),
    ]
    return [(i * 2 - 5, *line) for i, line in enumerate(lines)]


def _generate_flat_line(rng: Random, order_id: str, order_date: date) -> tuple:
    customer_id = _skewed_choice(
        rng, [*CUSTOMER_IDS[:30], *CUSTOMER_IDS[-12:], "new 1", "new 2"]
    )
    product_name = _skewed_choice(
        rng, [*PRODUCT_NAMES[10:], *EDGE_CASE_TEXTS, "MUG", " Mug", "Novelty"]
    )
    region = rng.choice(REGIONS)
    category = rng.choice(CATEGORIES)
    return (
        order_id,
        order_date,
        customer_id,
        region,
        product_name,
        category,
        *_random_amounts(rng),
    )


def _generate_feed(rng: Random, orders: list[tuple]) -> list[tuple]:
    existing_order_ids = [order[0] for order in (*orders[:12], *orders[-4:])]
    order_ids = [f"N{i}" for i in range(90)] + existing_order_ids + [""]
    lines = []
    for i in range(400):
        order_date = date(2025, 12, 1) + timedelta(days=rng.randrange(36))
        sent_at = datetime(2026, 1, 1, tzinfo=UTC) + timedelta(hours=rng.randrange(120))
        sent_at -= timedelta(microseconds=rng.randrange(2))
        fields = _generate_flat_line(rng, _skewed_choice(rng, order_ids), order_date)
        fields_with_nulls = [None if rng.random() < 0.01 else field for field in fields]
        lines.append(((i - 100) * 2**53, sent_at, *fields_with_nulls))
    lines_with_duplicates = lines + rng.sample(lines, 60) + [lines[7]] * 230
    rng.shuffle(lines_with_duplicates)
    return lines_with_duplicates


def _generate_export_lines(rng: Random) -> list[tuple]:
    raw_lines = list(MALFORMED_LINES)
    for _ in range(700):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            _generate_flat_line(rng, f"E{rng.randrange(400)}", _random_date(rng))
        )
        raw_lines += buffer.getvalue().splitlines()
    raw_lines += raw_lines[-20:]
    rng.shuffle(raw_lines)
    file_names = ["b.csv", "a.csv", "odd name+1.csv"]
    rows = [
        (i * 7 - 50, _skewed_choice(rng, file_names), line)
        for i, line in enumerate(raw_lines)
    ]
    rng.shuffle(rows)
    return [*rows, (-999, "only a header.csv", EXPECTED_HEADER)]


def _generate_warehouse() -> dict[str, list[tuple]]:
    order_date = date(1995, 1, 1)
    prices = [
        24.9,
        1.005,
        2.675,
        -0.125,
        9999999999.99,
        1e10,
        float("nan"),
        float("inf"),
        None,
    ]
    prices += [9999999999.994, 9999999999.995, -9999999999.995]
    discount_rates = [
        0.05,
        0.045,
        999.99,
        999.994,
        999.995,
        1000.0,
        float("-inf"),
        None,
    ]
    return {
        "region": [(0, "North"), (1, "South"), (2, "Empty")],
        "nation": [(0, 0), (1, 1), (2, 7), (3, None)],
        "customer": [(key, f"Buyer {key}", key) for key in range(5)]
        + [(5, None, None)],
        "part": [(1, "Bolt", "Small", 1.5)],
        "orders": [(key, key, order_date) for key in range(7)]
        + [(7, None, order_date), (8, 0, None)],
        "lineitem": [
            (order_key, 1, 2.0, price, discount_rate)
            for order_key in range(10)
            for price in prices[order_key % 2 :]
            for discount_rate in discount_rates
        ],
    }
