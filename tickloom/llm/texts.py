"""Helpers for applying Python functions to full texts with bounded memory usage."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tickloom.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

# As Python objects, words use ten times the memory of the raw text, so tokenize in chunks of this size.
PIECE_BYTES = 1024**2

# Spark's default 64 MB batch is buffered several times off-heap during transfer to Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * PIECE_BYTES

_WHITE_SPACE = re.compile(rb"\s")

Kernel = Callable[[list[bytes]], pa.Array]


def split_text(
    text: bytes, boundary: re.Pattern[bytes] = _WHITE_SPACE
) -> Iterator[bytes]:
    """Split text at `boundary` matches into chunks of about `PIECE_BYTES`. Always yields at least one chunk."""
    start = 0
    while match := boundary.search(text, start + PIECE_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def _iter_text_batches(batch: pa.Array) -> Iterator[list[bytes]]:
    buffer, buffered_bytes = [], 0
    for value in batch:
        buffer.append(value.as_py() or b"")
        buffered_bytes += len(buffer[-1])
        if buffered_bytes >= PIECE_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def map_texts(
    texts: Column, make_kernel: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply a kernel, created once per task, to batches of UTF-8 encoded texts. Nulls are treated as empty.

    Only this column is sent to Python; the others stay in the JVM and can still be pruned. Sets a small Arrow
    batch size on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            yield from map(kernel, _iter_text_batches(batch))

    return arrow_udf(apply, result_type)(texts.cast("binary"))
