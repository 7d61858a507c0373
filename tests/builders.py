"""Builders for small test tables. All symbols, prices and messages are synthetic."""

from __future__ import annotations

import itertools
import json
import uuid
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

# Minute 60 is midnight, and daylight saving time starts at minute 180 in the test session's time zone.
START = datetime(2024, 3, 30, 23, 0)

_TIMESTAMP_TYPE = pa.timestamp("us")

_ids = itertools.count(1)


def at_minute(minute: float) -> datetime:
    return START + timedelta(minutes=minute)


def encode_payload(row: dict) -> str:
    """Serialize an archived tick to the JSON wire format."""
    prices = row["price_data"] and {
        name.removesuffix("_price"): value for name, value in row["price_data"].items()
    }
    timestamp = row["event_time"] and f"{row['event_time']:%Y-%m-%d %H:%M:%S}"
    fields = {
        "symbol": row["symbol"],
        "count": row["tick_count"],
        "timestamp": timestamp,
        "priceData": prices,
    }
    return json.dumps(fields)


def make_message(
    payload, minute=0.0, topic="quotes_main", partition=0, **overrides
) -> dict:
    """Build a message with a new offset."""
    position = {"topic": topic, "partition_id": partition, "msg_offset": next(_ids)}
    return (
        position
        | {"arrival_time": at_minute(minute), "msg_key": "sender", "payload": payload}
        | overrides
    )


def make_tick_message(row: dict, **overrides) -> dict:
    return make_message(
        encode_payload(row), arrival_time=row["arrival_time"], **overrides
    )


def make_revision(row: dict, minute=1000.0, withdrawn=False) -> dict:
    """Build a revision with a new id that updates a tick to the values in ``row``."""
    return row | {
        "revision_id": next(_ids),
        "revised_at": at_minute(minute),
        "withdrawn": withdrawn,
    }


def make_upload(name: str, text, minute=0.0) -> dict:
    return {
        "file_id": next(_ids),
        "file_name": name,
        "landed_at": at_minute(minute),
        "file_text": text,
    }
