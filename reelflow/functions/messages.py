"""JSON encoding of output rows as keyed messages.

Output messages use camelCase field names and write null fields explicitly
(``"title": null``), as the consumers of the application expect. Window
bounds are formatted as UTC instants without a fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelflow.functions.instants import format_instant

_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_object(**fields: Column) -> Column:
    """``{"name": value, ...}`` as JSON text, nulls written as null."""
    return F.to_json(F.struct(*[col.alias(name) for name, col in fields.items()]), _KEEP_NULLS)


def instant_text(ts: Column, fraction: str = "") -> Column:
    """A UTC instant; ``fraction`` is the pattern of its decimals, ``SSS`` for milliseconds."""
    return format_instant(ts, fraction)
