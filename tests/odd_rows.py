"""A small warehouse of edge-case rows. All values and corrupted lines are synthetic test data.

It focuses on cases that are rare in real data: date range boundaries, extreme ids, years and
prices, ties, nulls in every nullable column, and malformed CSV.
"""

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from metricloom.sources.schemas import EXPORT_RECORDS
from tests.support import at

USERS = [*range(40), -1, 2**40, 2**63 - 1, -(2**63), None]
ACTIONS = ["view"] * 9 + ["like"] * 5 + ["View", " like", "", None]
SOURCES = ["ads"] * 6 + ["organic"] * 6 + ["Ads", "organic ", "", "партнёр", None]
GROUPS = [0, 1, 2, 3] * 4 + [4, -7, None]
DELAYS = [0] * 12 + [1, 899, 900, 1799, 1800, -1, 4 * 86400, 40 * 86400]

EDGE_TIMES = """
    2022-10-26 2022-11-02 2022-11-09 2022-12-01 2022-12-11 2022-12-12 2022-12-21 2023-01-01
    2023-01-02 2023-01-03 2023-01-06 2023-01-09 2023-01-10 2023-01-10T10:45 2023-01-10T11:00
    1970-01-01 1582-10-10 0001-01-09 9999-10-01 2022-03-13T02:30 2022-11-06T01:30
""".split()

EDGE_PURCHASE_TIMES = """
    2016-02-29 2017-01-01 2017-01-02 2017-03-12T02:30 2017-07-01 2017-10-03 2018-01-01
    2018-04-01 2018-07-01
""".split()

TEXTS = ["", " ", "a", "A", "é", "é", "￿", "😀", 'say "hi", twice', "back\\slash"]
STATUSES = ["delivered"] * 14 + [
    "canceled",
    "canceled",
    "unavailable",
    "Delivered",
    None,
]
PRICES = ["10.00"] * 4 + [
    "0.10",
    "0.20",
    "0.30",
    "0.00",
    "-5.00",
    "9999999999.99",
    None,
]

# Field values that are either invalid or at the boundary of what is valid.
EDGE_CASE_FIELDS = [
    *[
        "2017-02-30 00:00:00",
        "2016-02-29 23:59:59",
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
    ],
    *[
        "2017-01-01 24:00:00",
        "2017-01-01 23:59:60",
        "2017-1-1 00:00:00",
        "2017-01-01T00:00:00",
    ],
    *[
        "2017-01-01 00:00:00 ",
        "2017-01-01 00:00:00\n",
        "2017-01-01",
        "1.",
        ".5",
        "1.234",
        "+1",
    ],
    *[
        "1e3",
        "-0",
        "007",
        "١٢",
        "9" * 16,
        "9" * 17,
        "9" * 19,
        "1\n",
        '""',
        '"',
        '""""',
        'a"b',
    ],
    *[
        '"a"b',
        ' "a"',
        '"a,b"',
        '"a\nb"',
        "a\rb",
        "\\",
        '"\\"',
        "#",
        "null",
        "\0",
        '""' * 3000,
    ],
]


def _random_time_near(random: Random, boundaries: list[str]) -> datetime:
    offset_micros = random.choice([0, 0, 1, -1, 1_000_000, -1_000_000])
    return at(random.choice(boundaries)) + timedelta(microseconds=offset_micros)


def _generate_log_row(random: Random) -> dict:
    time_ranges = [
        ("2022-10-25", 16),
        ("2022-12-10", 33),
        ("2023-01-09", 1.5),
        ("2023-01-10T06", 0.25),
    ]
    start, days = random.choice(time_ranges)
    time = at(start) + timedelta(seconds=int(random.uniform(0, days * 86400)))
    if random.random() < 0.15:
        time = _random_time_near(random, EDGE_TIMES)
    received_at = time + timedelta(seconds=random.choice(DELAYS))
    if not 2022 <= received_at.year <= 2023:
        received_at = at("2022-12-15")
    user_id = random.choice([7, random.choice(USERS), random.choice(USERS)])
    if time > at("2022-12-18") and random.random() < 0.3:
        user_id = random.randrange(100, 220)
    return {
        "user_id": user_id,
        "time": None if random.random() < 0.02 else time,
        "action": random.choice(ACTIONS),
        "source": random.choice(SOURCES),
        "exp_group": random.choice(GROUPS),
        "received_at": received_at,
    }


def _generate_log(random: Random, size: int) -> list[dict]:
    rows = [_generate_log_row(random) for _ in range(size)]
    spike_time = at("2023-01-10T10:50")
    spike_row = {
        **rows[0],
        "user_id": 7,
        "action": "view",
        "time": spike_time,
        "received_at": spike_time,
    }
    return rows + random.sample(rows, size // 10) + [spike_row] * (size // 10)


def _generate_shop_tables(random: Random, ids: range) -> dict[str, list[dict]]:
    def random_timestamp() -> datetime | None:
        uniform_time = at("2016-10-01") + timedelta(
            seconds=random.randrange(640 * 86400)
        )
        return random.choice(
            [uniform_time] * 12
            + [_random_time_near(random, EDGE_PURCHASE_TIMES)] * 3
            + [None]
        )

    buyer_ids = [f"p{number}" for number in range(len(ids) // 3)] + TEXTS + [None] * 5
    product_ids = [f"g{number}" for number in range(25)] + TEXTS + [None]
    customers = [
        {
            "customer_id": f"c{number}",
            "customer_unique_id": random.choice(
                ["reseller", *random.choices(buyer_ids, k=4)]
            ),
            "customer_city": random.choice([*TEXTS, None, "x" * 5000]),
        }
        for number in ids
    ]
    orders = [
        {
            "order_id": f"o{number}",
            "customer_id": random.choice(
                [f"c{number}"] * 17 + [f"c{ids[0]}", "unknown", None]
            ),
            "order_status": random.choice(STATUSES),
            **{
                name: random_timestamp()
                for name in EXPORT_RECORDS["csv_orders"].names[3:]
            },
        }
        for number in ids
    ]
    items = [
        {
            "order_id": f"o{random.randrange(ids.start, ids.stop + 10)}",
            "product_id": random.choice(product_ids),
            "price": (price := random.choice(PRICES)) and Decimal(price),
            "shipping_limit_date": random_timestamp(),
        }
        for _ in range(2 * len(ids))
    ]
    return {"customers": customers, "orders": orders, "order_items": items + items[:40]}


def _format_csv_line(random: Random, row: dict) -> str:
    values = [
        f"{v:%Y-%m-%d %H:%M:%S}" if isinstance(v, datetime) else v for v in row.values()
    ]
    buffer = io.StringIO()
    quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def _corrupt_csv_line(random: Random, line: str) -> str:
    fields = line.split(",")
    fields[random.randrange(len(fields))] = random.choice(EDGE_CASE_FIELDS)
    return random.choice([",".join(fields)] * 6 + [line + ",", line[: len(line) // 2]])


def _generate_export(random: Random, rows: list[dict]) -> list[dict]:
    lines = [_format_csv_line(random, row) for row in rows]
    header = ",".join(rows[0])
    lines += [_corrupt_csv_line(random, line) for line in random.choices(lines, k=400)]
    lines += [header, header, f" {header}", "", None, " ", "," * header.count(",")]
    random.shuffle(lines)
    export_dates = [
        at(random.choice(["2018-09-03", "2018-09-10", "2018-09-17"])) for _ in lines
    ]
    return [
        {
            "line_id": line_id,
            "file_name": f"{day:%F}.csv",
            "exported_at": day,
            "line_text": line,
        }
        for line_id, (line, day) in enumerate(zip(lines, export_dates))
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    stored = _generate_shop_tables(random, range(400))
    exported = _generate_shop_tables(random, range(300, 700))
    return {
        "feed_actions": _generate_log(random, 4000),
        "message_actions": _generate_log(random, 1200),
        **{f"shop_{name}": rows for name, rows in stored.items()},
        **{
            f"csv_{name}": _generate_export(random, rows)
            for name, rows in exported.items()
        },
    }
