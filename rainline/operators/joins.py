"""Join helpers: broadcasting only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows, that jobs broadcast. A one-row-per-minute table over
#: seven years of minutes stays below it (about 16 bytes a row once hashed).
MAX_BROADCAST_ROWS = 4_000_000


def checked_broadcast(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Count ``side`` (stopping at ``max_rows + 1``) and return it with a
    broadcast hint only when it fits. Beyond the bound the join falls back to a
    shuffle join, which AQE can still split when keys are skewed.

    Nothing is cached: Spark finds a cached table by its path, so a kept minute
    table would hide files that arrive later in the same session.
    """
    fits = side.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(side) if fits else side), fits


def apply_broadcast(side: DataFrame, broadcast: bool | None) -> DataFrame:
    """``True`` hints a broadcast (the caller has checked the size), ``False``
    or ``None`` leave the choice to the planner and AQE."""
    return F.broadcast(side) if broadcast else side
