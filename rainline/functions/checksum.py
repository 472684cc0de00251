"""Order-independent checksums of record tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainline.functions.text import col


def record_crc(key: str | Column, value: str | Column) -> Column:
    """CRC-32 (IEEE polynomial) of the key bytes followed by the value bytes."""
    return F.crc32(F.concat(col(key), col(value)))


def crc_sum(key: str | Column = "key", value: str | Column = "value") -> Column:
    """Exact sum of record CRCs as DECIMAL(38,0), an aggregate that is
    combined map-side, so input and sorted output must agree."""
    return F.coalesce(F.sum(record_crc(key, value).cast("decimal(38,0)")),
                      F.lit(0).cast("decimal(38,0)"))
