"""Generate a small shop dataset with a high rate of the edge cases that the table schemas allow.

All names, addresses and malformed files are synthetic test data.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from tests.shop import ShopBuilder, day
from tillbook.functions.csv_text import BYTE_ORDER_MARK
from tillbook.sources.tables import DATE, FEED_TABLES, TEXT, feed_header, feed_schema

MAX_ID = 2**63 - 1
NAMES = [
    "DES-1",
    "DES-1",
    "ÓPT-2",
    " des-3 ",
    'a "b", c',
    "two\nlines",
    "two\r\nlines",
    "🌿" * 300,
    "back\\",
    "",
    None,
]
CATEGORIES = [
    "Despensa",
    "Despensa",
    "Despensa",
    "Óptica",
    "Óptica",
    "Optica",
    "Despensa ",
    "🌿",
    "ｚ",
    "",
    None,
]
CITIES = [
    "Úrbiga",
    " úrbiga ",
    "ÚRBIGA",
    "U\N{COMBINING ACUTE ACCENT}rbiga",
    "Vado",
    " ",
    "",
    None,
]
EMAILS = [
    "ana@shop.example",
    " ANA@shop.example ",
    "ñu@shop.example",
    "ÑU@shop.example",
    "none",
    "none",
    "",
    None,
]
METHODS = [
    "card",
    "card",
    "cash",
    "transfer",
    "bizum",
    " CARD ",
    "\tcash",
    "voucher",
    "",
    None,
]
VALID_FIELDS = {
    "number": ["1", "2", "3", " 4 ", '"5"', "006", ""],
    "date": ["2024-01-05", "2024-02-29"],
    "text": ["a"],
}
EDGE_CASE_FIELDS = [
    *(
        "-1",
        "+1",
        "1.5",
        "0.125",
        "1.2345",
        "-0.50",
        "1.",
        ".5",
        '"6,5"',
        "5%",
        "1E+07",
        "1e3",
        "١",
        "1\r",
        "\t1",
    ),
    *(
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "10000000000.00",
        "0" * 50 + "7",
    ),
    *(
        "2023-02-29",
        "2024-1-5",
        "05/01/2024",
        "2024-01-05T10:00",
        "2024-01-05 x",
        "2024-01-05x",
        "0000-01-01",
    ),
    *('"open', 'in"side', '"a""b"', '"a"b', ' "a"', '""', '""""', '"a,b"', " ", "a,b"),
]


def build_edge_case_shop(data_dir: Path, seed: int = 7) -> ShopBuilder:
    shop = ShopBuilder(data_dir)
    rng = random.Random(seed)
    product_ids = [*range(1, 25), -3, MAX_ID]
    for product_id in [*product_ids, 90, 91]:
        shop.product(
            product_id,
            rng.choice(NAMES),
            rng.choice(CATEGORIES),
            rng.choice([10, 10, "2.50", "0.99", None]),
        )
    for store_id in range(1, 6):
        shop.add("shop_stores", rng.choice(NAMES), rng.choice(CITIES), key=store_id)
    for customer_id in range(1, 30):
        signup_date = rng.choice([day(-400), day(-400), day(70), day(95), None])
        shop.add(
            "shop_customers",
            rng.choice(EMAILS),
            rng.choice(CITIES),
            signup_date,
            key=customer_id,
            copies=_random_copy_count(rng),
        )
    _add_orders(shop, rng, product_ids)
    _add_corrections(shop, rng, product_ids)
    for _ in range(70):
        _add_uploads(shop, rng)
    for rows in shop.rows.values():
        rng.shuffle(rows)
    return shop


def _random_copy_count(rng: random.Random) -> int:
    return rng.choices([1, 2, 7], [20, 2, 1])[0]


def _add_orders(shop: ShopBuilder, rng: random.Random, product_ids: list[int]) -> None:
    # These dates cover a leap day, both spring DST transitions, and the same months in consecutive years.
    dates = [
        day(n) for n in (*range(55, 100), *range(420, 428), 334, 335, 454, 455, 456)
    ] + [day(90)] * 8
    for _ in range(500):
        business_date = rng.choice(dates)
        arrival_time = datetime.combine(
            business_date, time(rng.choice([0, 2, 23]), rng.choice([0, 30]))
        )
        arrival_time += timedelta(days=rng.choices([0, 1, 50], [12, 1, 1])[0])
        order_date = rng.choices(
            [business_date, None, date(2010, 1, 1), date(2031, 1, 1)], [60, 3, 1, 1]
        )[0]
        store_id = rng.choice([1, 1, 1, 1, 2, 2, 3, 77, None])
        customer_id = rng.choice([1] * 10 + [*range(2, 33), None, None])
        order_id = shop.order(
            order_date, store_id, customer_id, rng.choice(METHODS), arrival_time
        )
        bundle = [1, 2, 3, 4] if rng.random() < 0.1 else []
        n_lines = rng.choices([0, 2, 4, 25], [1, 8, 8, 1])[0]
        for product_id in bundle + rng.choices(
            [1] * 12 + [*product_ids, 99, None], k=n_lines
        ):
            delay_seconds = rng.choices(
                [0, 86_400, 86_401, -86_400, -86_401, 4_000_000], [20, 1, 1, 1, 1, 1]
            )[0]
            shop.line(
                rng.choices([order_id, None, 9_999], [50, 1, 1])[0],
                product_id,
                price=rng.choice([10, 10, 9, "0.10", "2.25", "0.01", 0, -1, None]),
                quantity=rng.choice([1, 1, 1, 1, 2, 2, 3, 40, 0, -1, None]),
                discount=rng.choice(
                    [
                        0,
                        0,
                        "0.1",
                        "0.101",
                        "0.2",
                        "0.35",
                        "0.351",
                        "-0.05",
                        "9.999",
                        None,
                    ]
                ),
                at=arrival_time + timedelta(seconds=delay_seconds),
                copies=_random_copy_count(rng),
            )
    for offset in (55, 55, 419, 419):
        shop.line(shop.order(day(offset), store=2, customer=3), product=5)
    for offset, quantity in enumerate([5, 7, 2**31 - 1, 6, -(2**31), 2**31 - 1]):
        order_id = shop.order(
            day(200 + 31 * offset), store=4, customer=40 + offset, key=MAX_ID - offset
        )
        shop.line(order_id, 20 + offset % 5, "9999999999.99", quantity, copies=2)


def _add_corrections(
    shop: ShopBuilder, rng: random.Random, product_ids: list[int]
) -> None:
    line_ids = [row[0] for row in rng.sample(shop.rows["order_items"], 60)] + [
        -5,
        10**9,
        MAX_ID,
    ]
    for _ in range(200):
        operation = rng.choice(["upsert", "upsert", "upsert", "delete", "UPSERT", None])
        payload = [
            rng.randint(1, 510),
            rng.choice([*product_ids, 99]),
            rng.choice([1, 30, None]),
            rng.choice([10, None]),
        ]
        shop.correction(
            rng.choice(line_ids),
            operation,
            datetime(2024, 5, rng.randint(1, 3)),
            *payload,
            copies=_random_copy_count(rng),
        )
        valid_from = rng.choice(
            [day(0), day(60), day(61), day(75), day(90), day(421), None]
        )
        shop.price_change(
            rng.choice([*product_ids[:20], 99]),
            rng.choice([10, 10, 12, None]),
            valid_from,
            _random_copy_count(rng),
        )


def _add_uploads(shop: ShopBuilder, rng: random.Random) -> None:
    feed = rng.choice([*FEED_TABLES, "orders", "orders", "order_items"])
    field_types = [
        {DATE: "date", TEXT: "text"}.get(column.dataType, "number")
        for column in feed_schema(feed)
    ]

    def generate_csv_line() -> str:
        fields = [
            rng.choice(
                EDGE_CASE_FIELDS if rng.random() < 0.12 else VALID_FIELDS[field_type]
            )
            for field_type in field_types
        ]
        fields[0] = str(rng.randint(1, 80)) if rng.random() < 0.7 else fields[0]
        return rng.choices(
            [",".join(fields), ",".join(fields[1:]), "", " "], [20, 1, 1, 1]
        )[0]

    header = feed_header(feed)
    header_variants = [
        header,
        BYTE_ORDER_MARK + header,
        header.upper(),
        f'"{header}',
        header + ",till",
    ]
    header = rng.choices(header_variants, [12, 3, 1, 1, 1])[0]
    line_ending = rng.choice(["\r\n", "\r\n", "\n"])
    text = "".join(
        row + line_ending
        for row in [
            header,
            *(generate_csv_line() for _ in range(rng.choice([0, 5, 30, 30]))),
        ]
    )
    body = rng.choices(
        [text, text[:-1], text[:-7], "", BYTE_ORDER_MARK, "\n", None],
        [20, 3, 2, 1, 1, 1, 2],
    )[0]
    for _ in range(_random_copy_count(rng)):
        shop.upload(
            rng.choices([feed, "returns"], [20, 1])[0],
            body,
            datetime(2024, 1, rng.randint(1, 9)),
        )
