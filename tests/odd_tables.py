"""Small input tables, all made up for the tests, in which odd rows are the rule.

Values are drawn from short lists and times from a coarse grid, a millisecond either way. So ties,
repeats, nulls and distances of exactly 30 minutes, 24 hours or 7 days all occur many times.
"""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

from tests.support import append_parquet_file, make_message
from tillstream.defaults import AS_OF
from tillstream.functions.clock import start_of_day
from tillstream.functions.events import FUNNEL_STEPS, PRODUCT_EVENTS
from tillstream.plans.monitoring.series import (
    ERRORS_METRIC,
    LAG_METRIC,
    RECEIVED_METRIC,
    SENT_METRIC,
)
from tillstream.schemas import FUNNEL_MEASURES, SITE_ACTIONS

# Around the end of a month, the retention limit and the limits of the default report periods.
DAYS = [date(2026, 1, 31), *(date(2026, 2, day) for day in (1, 7, 8, 14, 15))]
USERS = ["", "crawler", "crawler", "crawler", "u1", "U1", "u2", "ü", "я", "😀", "ｚ"]
TYPES = [*FUNNEL_STEPS * 2, *PRODUCT_EVENTS, "search", "checkout ", ""]
PRODUCTS = [None, "", "P1", *["p1", "p2"] * 4, *(f"p{n}" for n in range(3, 14))]
CATEGORIES = [None, "", "c1", "c1", "c2"]
BRANDS = [None, "", "Acme", "acme", "Acme ", "Caf\u00e9", "Cafe\u0301", "x' OR '1'='1"]
DEVICES = ["mobile", "tablet", "desktop", "unknown", ""]
PAGES = [None, "", "/", "/?a=1", "/a", "/a?b?c", "/A", "/b", "/c", "/я", "?only"]
SITES = [
    "direct",
    "https://One.example/x",
    "http://two.example?q",
    "https://",
    "HTTP://no.example",
]
PHRASES = [
    None,
    "",
    " \t",
    "Red  Shoes",
    "red\nshoes ",
    "ПЛАТЬЕ",
    "платье",
    'a "b" \\ c',
]
PRICES = [None, 0.0, -5.0, 10.0, 10.0, 12.5]

# Deliberately unusable payloads, and values that make a payload unusable or unusual.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe{}",
    b'{"a": 1',
    b"{} x",
    b"[1]",
    b"null",
    b'"text"',
]
EDGE_CASE_VALUES = {
    "event_type": [None, 5, "5", ["search"], "CheckOut", "ПОИСК", True, "true"],
    "user_id": [None, 7],
    "timestamp": [
        None,
        2026,
        "2026-02-30T00:00:00Z",
        "1969-12-31T23:59:59.9999Z",
        "2026-02-01",
    ],
    "price": [None, "7", "-12.5", "", "NaN", "1,5", "1e3", 1e21, {"amount": 1}],
    "device": [None],
    "referrer": [None],
    "Event_Type": ["search"],
    "extra": [{"user_id": "inner"}, [None], False],
}

# Lines of a metric page, the later ones deliberately malformed.
PAGE_LINES = [
    "# HELP made_up 1",
    "",
    "plain 1",
    "with:colon{} -1.5e-3",
    'timed{b="2",a="1"} 12 1776470489960',
    'replaced{job="own",instance="own",z=""} NaN',
    r'escaped{text="a \"b\", c={d}",path="C:\\new\\",two="one\ntwo"} +Inf',
    'posing{a="} 5",b=",c="} -Inf 0',
    "no_value",
    "bad_value twelve",
    'open{a="1} 2',
    "too_many 1 2 3",
    'twice{a="1",a="2"} 1',
    "endless 1 99999999999999999999",
]


def write_input_tables(folder: Path, seed: int) -> None:
    random = Random(seed)
    tables = {
        "raw_events": raw_events(random, 900),
        "topic_messages": topic_messages(random, 400),
        "site_actions": site_actions(random, 400),
        "catalog_entries": catalog_entries(random),
        "metric_samples": metric_samples(random, 1200),
        "scrape_pages": scrape_pages(random, 30),
        "upload_files": upload_files(random, 25),
        **increments(random, 120),
        "insert_files": insert_files(random, 12),
    }
    tables["topic_messages"] += generate_repairable_messages(random, 60)
    for name, rows in tables.items():
        append_parquet_file(folder, name, rows)


def moment(random: Random) -> datetime:
    return start_of_day(random.choice(DAYS)) + timedelta(
        hours=random.choice([0, 11, 12, 23]),
        minutes=random.choice([0, 0, 30, 59]),
        milliseconds=random.choice([0, 0, 0, -1, 1, 999, 1000]),
    )


def generate_raw_event(random: Random) -> dict:
    pick, when = random.choice, moment(random)
    return {
        "event_id": pick(
            ["", f"e{random.randrange(150)}", f"e{random.randrange(150)}"]
        ),
        "event_type": pick(TYPES),
        "timestamp": when,
        "user_id": pick(USERS),
        "session_id": pick(["", "s1", "s2"]),
        "product_id": pick(PRODUCTS),
        "product_name": pick([None, "", "Шарф\r\n\u2028"]),
        "category_id": pick(CATEGORIES),
        "category_name": pick([None, None, "", "Coats", "Hats"]),
        "brand": pick(BRANDS),
        "price": pick(PRICES),
        "url": pick(PAGES),
        "referrer": pick(PAGES + SITES),
        "search_query": pick(PHRASES),
        "device": pick(DEVICES),
        "processed_at": when + timedelta(seconds=pick([-3, 0, 2, 5, 90_000])),
    }


def raw_events(random: Random, count: int) -> list[dict]:
    rows = [generate_raw_event(random) for _ in range(count)]
    stored_again = [
        {**row, "processed_at": AS_OF} for row in random.choices(rows, k=count // 20)
    ]
    return rows + random.choices(rows, k=count // 10) + stored_again


def topic_messages(random: Random, count: int) -> list[dict]:
    def payload() -> bytes | None:
        if random.random() < 0.1:
            return random.choice(MALFORMED_PAYLOADS)
        row = generate_raw_event(random)
        zone = random.choice([UTC, timezone(timedelta(hours=-5, minutes=-30))])
        row["timestamp"] = (row["timestamp"] + timedelta(microseconds=999)).astimezone(
            zone
        )
        kept = {key: value for key, value in row.items() if random.random() > 0.04}
        if random.random() < 0.7:
            kept = {key: value for key, value in kept.items() if value is not None}
        for key in random.sample(sorted(EDGE_CASE_VALUES), random.choice([0, 0, 1, 2])):
            kept[key] = random.choice(EDGE_CASE_VALUES[key])
        escaped = random.random() < 0.5
        return json.dumps(
            kept, ensure_ascii=escaped, default=datetime.isoformat
        ).encode()

    payloads = [payload() for _ in range(count)]
    return [
        make_message(
            body,
            2 * offset,
            msg_partition=offset % 3,
            broker_ts=AS_OF - timedelta(minutes=random.choice([0, 1, 60, 721])),
            message_key=(
                random.choice([None, b"", b"a", b"\xff"]) if offset % 3 else None
            ),
        )
        for offset, body in enumerate(
            payloads + random.choices(payloads, k=count // 10)
        )
    ]


def generate_repairable_messages(random: Random, count: int) -> list[dict]:
    """Payloads with the faults that a replay mends, and with look-alikes that it must not."""
    times = [1770000000123, "1770000000123", 177000000012, "2026-02-01T10:00:00.98765"]
    times += ["2026-02-30T10:00:00", "2026-02-01T10:00:00", "2026-02-01T10:00:00Z"]
    prices = ["12,5", "12,50", "12,505", "-1,5", ",5", 3]

    def payload() -> dict:
        faults = {"timestamp": random.choice(times), "price": random.choice(prices)}
        return generate_raw_event(random) | faults

    return [
        make_message(payload(), 1 + 2 * number, broker_ts=AS_OF)
        for number in range(count)
    ]


def insert_files(random: Random, count: int) -> list[dict]:
    def line() -> str:
        row = generate_raw_event(random)
        kept = {key: value for key, value in row.items() if random.random() > 0.1}
        for key in random.sample(
            ["timestamp", "price", "extra"], random.choice([0, 0, 1])
        ):
            kept[key] = random.choice([*EDGE_CASE_VALUES[key], "2026-02-30 00:00:00"])
        text = json.dumps(
            kept, ensure_ascii=False, default=lambda time: f"{time:%F %T.%f}"
        )
        # Some lines are deliberately cut off, blank or no object.
        return random.choice([text] * 12 + [text[:-1], "", " ", "[1]", "{}"])

    def body() -> str:
        return random.choice(["\n", "\r\n"]).join(
            line() for _ in range(random.choice([0, 30, 30]))
        )

    bodies = [body() for _ in range(count)]
    rows = [
        {"load_id": number, "received_at": AS_OF, "body": text}
        for number, text in enumerate(bodies + bodies[:2], -1)
    ]
    return rows + rows[:3]


def site_actions(random: Random, count: int) -> list[dict]:
    rows = []
    for number in range(count):
        row = generate_raw_event(random) | {"event_id": f"a{number}"}
        row["timestamp"] += timedelta(microseconds=random.choice([0, 0, 1]))
        rows.append({name: row[name] for name in SITE_ACTIONS})
    return rows + random.choices(rows, k=count // 5)


def catalog_entries(random: Random) -> list[dict]:
    def product() -> dict:
        return {
            "id": random.choice([*PRODUCTS[:-3], "unsold"]),
            "name": random.choice([None, "Шарф", 'A "hat" 😀']),
            "brand": random.choice(BRANDS),
            "price": random.choice([None, 10, 990]),
            "url": random.choice(PAGES),
        }

    lists = [
        None,
        [],
        [None, product()],
        *([product() for _ in range(6)] for _ in range(4)),
    ]
    categories = ["c0", "c3", "c4", "c1", "c1", "", None]
    return [
        {
            "entry_no": 10 - number,
            "category_id": category,
            "category_name": name,
            "products": items,
        }
        for number, (category, items) in enumerate(zip(categories, lists))
        for name in [random.choice([None, "Coats", "Hats"])]
    ]


def increments(random: Random, count: int) -> dict[str, list[dict]]:
    pick = random.choice

    def sales() -> dict:
        counts = {
            name: pick([0, 0, 0, 3])
            for name in ("views_count", "cart_adds", "purchases")
        }
        return {**counts, "total_revenue": pick([0.0, 0.0, 2.5, -2.5])}

    def day() -> date:
        return pick([date(2025, 12, 31), date(2026, 2, 10), *DAYS[1:]])

    def daily() -> dict:
        users = sorted(set(random.choices(USERS, k=pick([0, 1, 5]))))
        keys = {
            "event_date": day(),
            "event_type": pick(TYPES[-3:]),
            "device": pick(DEVICES[-3:]),
        }
        return {**keys, "event_count": pick([0, 5, 5, 9]), "user_ids": users}

    def category() -> dict:
        names = {
            "category_id": pick(["", "c1", "c2", "c3"]),
            "category_name": pick(["", "Hats"]),
        }
        return {"event_date": day(), **names, **sales()}

    def brand() -> dict:
        return {"event_date": day(), "brand": pick(BRANDS[1:]), **sales()}

    def funnel() -> dict:
        hour = start_of_day(day()) + timedelta(hours=pick([0, 1, 5, 11, 12, 23]))
        return {
            "event_hour": hour,
            **{name: pick([0, 0, 0, 0, 2]) for name in FUNNEL_MEASURES},
        }

    return {
        f"{row.__name__}_increments": [
            {"batch_id": batch, **row()} for batch in range(count)
        ]
        for row in (daily, category, brand, funnel)
    }


def metric_samples(random: Random, count: int) -> list[dict]:
    label_sets = [
        {},
        {"job": "collector", "instance": "one", "component_id": "enrich"},
        {"job": "collector", "instance": "two", "component_id": "enrich"},
        {"job": "collector", "component_id": "", "a_b": 'x\\n"\n', "a": "{я}"},
    ]

    def sample() -> dict:
        labels = list(random.choice(label_sets).items())
        random.shuffle(labels)
        around = AS_OF - timedelta(hours=random.choice([0, 0, 0, 0, 12, 15 * 24]))
        jitter = timedelta(microseconds=random.choice([0, 0, 0, -1, 1, 7_000_000]))
        return {
            "metric": random.choice(
                [
                    RECEIVED_METRIC,
                    SENT_METRIC,
                    ERRORS_METRIC,
                    LAG_METRIC,
                    LAG_METRIC,
                    "other",
                ]
            ),
            "labels": labels,
            "ts": around + timedelta(seconds=15 * random.randint(-30, 6)) + jitter,
            "value": random.choice(
                [math.nan, math.inf, -1, 1000, *range(1001, 1200, 20), 2000.5]
            ),
        }

    rows = [sample() for _ in range(count)]
    return rows + random.choices(rows, k=count // 10)


def scrape_pages(random: Random, count: int) -> list[dict]:
    def body() -> str | None:
        counters = [
            f'{metric}{{component_id="enrich"}} {random.randrange(100)}'
            for metric in (RECEIVED_METRIC, SENT_METRIC, ERRORS_METRIC, LAG_METRIC)
        ]
        text = "\n".join(random.choices(PAGE_LINES, k=8) + counters)
        return random.choice([None, "", text, text, text + "\n", text + "\n"])

    return [
        {
            "scrape_id": number,
            "job": "collector",
            "instance": f"edge{number % 2}",
            "scraped_at": AS_OF - timedelta(seconds=7 * (number - 2)),
            "body": body(),
        }
        for number in range(count)
    ]


def upload_files(random: Random, count: int) -> list[dict]:
    pick = random.choice

    def record() -> list[str]:
        fields = [
            pick(
                [*map(str, DAYS[:3] * 3), "2026-02-30", "2026-2-1", " 2026-02-01", ""]
            ),
            pick([*BRANDS[1:], "A, B", "#1"]),
            pick(["7", "7", "-12.5", "0", "100.25", "", "1,5", "1e3", "NaN"]),
            pick(
                [
                    "",
                    " padded ",
                    'say "hi"',
                    "a,b\tc",
                    "two\nlines",
                    "cr\r\n\r\nlf",
                    "end\\",
                ]
            ),
        ]
        return pick([fields] * 8 + [[], fields[:3], [*fields, ""]])

    def upload(number: int) -> dict:
        ending = pick(["csv", "csv", "CSV", "tsv", "Tsv", "txt", "csv.bak"])
        header = [["plan_date", "brand", "planned_revenue", "note"]]
        text = io.StringIO()
        csv.writer(
            text,
            delimiter="\t" if ending.lower() == "tsv" else ",",
            lineterminator=pick(["\n", "\r\n"]),
            quoting=pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerows(pick([[], header, *[header + [record() for _ in range(25)]] * 6]))
        return {
            "upload_id": number,
            "file_name": f"plan.{ending}",
            "uploaded_at": start_of_day(pick(DAYS[:3])),
            "body": pick(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + text.getvalue(),
        }

    return [upload(number) for number in range(count)]
