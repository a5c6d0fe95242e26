"""Event-time columns from epoch numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(col: str | Column, unit: str = "ms", truncate_to_second: bool = False) -> Column:
    """A UTC timestamp from an epoch number in ``unit`` (``ms``, ``s`` or
    ``us``); ``truncate_to_second`` rounds down to a whole second, as a
    computed event-time column over second-precision clocks does."""
    c = F.col(col) if isinstance(col, str) else col
    ms = {"ms": c, "s": c * 1000, "us": F.floor(c / 1000)}[unit]
    if truncate_to_second:
        return F.timestamp_seconds(F.floor(ms / 1000))
    return F.timestamp_millis(ms.cast("long"))
