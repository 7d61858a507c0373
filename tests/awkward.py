"""A small synthetic market dataset with many edge cases: nulls, duplicates, ties and boundary values."""

from __future__ import annotations

import random
from datetime import datetime

from tests.builders import make_message, make_tick_message

_DURATION_MINUTES = 260
_EDGE_CASE_SYMBOLS = (
    None,
    "",
    "null",
    "aaa",
    " AAA",
    "A,B",
    "A(1)",
    'Q"',
    "É",
    "É",
    "Ａ",
    "\U0001f600",
    "X\n",
    "A\\n",
)
_MICROSECOND = 1 / 60e6
_DELAYS = (
    0,
    1,
    1,
    1,
    1,
    1.25,
    1.5,
    2,
    2,
    2,
    5,
    10,
    10 + _MICROSECOND,
    45,
    -_MICROSECOND,
    -60,
)

# Deliberately malformed payloads.
_INVALID_PAYLOADS = (
    None,
    "",
    " \t\r\n",
    "busy",
    "[]",
    "{}",
    '{"priceData":null}',
    '{"priceData":{"close":"1"}}',
    '{"priceData":{"close":NaN}}',
    '{"priceData":{}} and more',
    '{"count":1.5,"priceData":{}}',
    '{"count":2147483648,"priceData":{}}',
    '(A,B,{"priceData":{}})',
)


def _corrupt_tick(row: dict, rng: random.Random) -> dict:
    field = rng.choice(list(row["price_data"]))
    return row | rng.choice(
        [
            {"event_time": None},
            {"event_time": datetime(1970, 1, 1)},
            {"price_data": None},
            {"price_data": row["price_data"] | {field: None}},
            {"price_data": dict.fromkeys(row["price_data"])},
            {"price_data": row["price_data"] | {"high_price": 0.01}},
            {"tick_count": None},
            {"tick_count": 7},
        ]
    )


def _generate_messages(ticks: list[dict], rng: random.Random) -> list[dict]:
    rows = [make_tick_message(row) for row in ticks if rng.random() < 0.6]
    for row in rng.sample(rows, 100):
        row["payload"] = f"({rng.choice(['', 'AAA', 'two\nlines)'])},{row['payload']})"
    rows += [
        make_message(payload, rng.uniform(0, _DURATION_MINUTES))
        for payload in _INVALID_PAYLOADS * 2
    ]
    rng.shuffle(rows)
    offset = 2**32 - 50_000_000
    for row in rows:
        offset += rng.choice([1] * 20 + [2, 70_000, 3_000_000])
        topic = rng.choice(["quotes_main"] * 9 + ["quotes_alt"] * 5 + ["Quotes_Main"])
        row.update(
            topic=topic, partition_id=rng.choice([0] * 9 + [1]), msg_offset=offset
        )
    rows += [
        make_tick_message(ticks[0], topic="clean", msg_offset=offset)
        for offset in range(65_530, 65_540)
    ]
    return rows + rng.choices(rows, k=80)
