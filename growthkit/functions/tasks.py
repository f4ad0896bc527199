"""Shipping library functions to Python workers.

Functions that run inside Spark tasks (``mapInPandas`` and friends) are
pickled by value when they come from this package, so executors do not need
the library installed; user-supplied functions pickle as usual.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def portable(*functions) -> None:
    """Make the given functions (and their growthkit modules) pickle by value."""
    for fn in functions:
        module = sys.modules.get(getattr(fn, "__module__", "") or "")
        if module is not None and module.__name__.split(".")[0] == "growthkit":
            cloudpickle.register_pickle_by_value(module)
