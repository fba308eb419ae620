"""Support for the few functions that run in Python workers."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with tasks and executors need no installed copy."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
