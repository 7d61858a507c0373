"""Predefined queries over a directory of tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. Durations are in
minutes. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests
use as a reference.

The docstrings use these terms for query inputs:

* *timed* ticks have an event time and price data. Missing numbers default to 0, and duplicates are retained.
* *quoted* ticks also have a symbol and a positive close, and are deduplicated by ``tick_id``.
* *tradable* ticks are quoted ticks that also have a positive open.
* *on-time* ticks are timed ticks that arrived at or after their event time, within the allowed lateness.
* *minute closes* are the closes of each symbol's last quoted tick in every clock minute.
* *minute returns* are the log returns between the closes of adjacent minutes.

Volumes are always absolute values. Symbols are compared exactly, null is treated as its own symbol, and
ties are broken by symbol in ascending code point order.
"""
