"""Reading the event property bag.

The bag is the text of a flat object, written either with single quotes (the
text form of a Python dict) or as JSON. Spark's JSON reader accepts both when
single quotes are allowed, so no per-row Python is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}
# A number outside quotes, after everything since the last one. Possessive, so that long strings need no stack.
BARE_NUMBER = r"""\G((?:[^'"0-9-]++|'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)"""
PROPERTY_MAP = T.MapType(T.StringType(), T.StringType())


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once for each row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_properties(text: Column | str) -> Column:
    """The bag as map<string, string>: strings without quotes, numbers as they are written.

    Unreadable text, also after the object's end, gives null.
    """
    quoted = F.regexp_replace(_c(text), BARE_NUMBER, '$1"$2"')
    bags = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), T.ArrayType(PROPERTY_MAP), JSON_OPTIONS)
    return once(bags, lambda read: F.when(F.size(read) == 1, F.get(read, F.lit(0))))


def property_fields(text: Column | str, *keys: str) -> Column:
    """A struct of the named keys as text; only those keys are materialised."""
    ddl = ", ".join(f"`{k}` STRING" for k in keys)
    return F.from_json(_c(text), ddl, JSON_OPTIONS)


def property_value(text: Column | str, key: str) -> Column:
    """One key of the bag as text, null when absent or unreadable."""
    return property_fields(text, key)[key]


def properties_json(props: Column | str) -> Column:
    """A property map back as JSON object text."""
    return F.to_json(_c(props))
