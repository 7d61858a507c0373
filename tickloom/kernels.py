"""Helpers for the few steps that run Python code on executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
