"""Timestamp parsing, zone conversion and minute keys.

Conventions:

* wall-clock times are ``TIMESTAMP_NTZ``;
* instants are ``TIMESTAMP`` and the session zone is UTC (see
  :func:`rainline.session.configure`), so casting a wall-clock time to
  ``TIMESTAMP`` reads it as UTC;
* minute keys are BIGINT epoch milliseconds of the minute's start, the cheapest
  join key for a hash or sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainline.functions.text import col

# ``yyyy-MM-dd HH:mm:ss`` with every field zero-padded.
LOCAL_STAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# ``M-d-yyyy H:mm ZONE``: one or two digits for the first two fields and the
# hour, two for the minute, then a zone name.
ZONED_STAMP_RE = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{2}) ([A-Za-z]+)\z"

# Offsets of the zone names that appear in observation stamps.
ZONE_OFFSETS = {"GMT": "+00:00", "UTC": "+00:00", "EST": "-05:00"}


def parse_local_stamp(c: str | Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` from text that is exactly
    ``yyyy-MM-dd HH:mm:ss`` and names a real date and time, else ``NULL``."""
    s = col(c)

    def part(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).try_cast("int")

    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(16,6)"))
    # Spark reads second 60 as the next minute; no clock shows it.
    return F.when(s.rlike(LOCAL_STAMP_RE) & (part(18, 2) < 60), ts)


def zone_offset(name: Column) -> Column:
    expr = None
    for zone, offset in ZONE_OFFSETS.items():
        expr = (F.when(name == zone, F.lit(offset)) if expr is None
                else expr.when(name == zone, F.lit(offset)))
    return expr


def parse_zoned_stamp(c: str | Column, date_order: str = "mdy", lenient: bool = False) -> Column:
    """Instant (``TIMESTAMP``) from ``M-d-yyyy H:mm ZONE`` text.

    ``date_order='dmy'`` reads the first field as the day. Without ``lenient``
    the fields must name a real date and time; with it, out-of-range fields roll
    over into the next larger unit (so ``1-30-2013`` read day first is
    2015-06-01), as a lenient calendar does.
    """
    if date_order not in ("mdy", "dmy"):
        raise ValueError("date_order must be 'mdy' or 'dmy'")
    s = col(c)
    parts = F.split(s, "[- :]", 6)

    def field(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    first, second = field(0), field(1)
    month, day = (first, second) if date_order == "mdy" else (second, first)
    year, hour, minute = field(2), field(3), field(4)
    offset = zone_offset(F.get(parts, 5))
    if lenient:
        base = F.try_make_timestamp(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                    F.lit(0).cast("decimal(16,6)"), offset)
        shift = F.make_interval(F.lit(0), month - 1, F.lit(0), day - 1, hour, minute)
        ts = base + shift
    else:
        ts = F.try_make_timestamp(year, month, day, hour, minute,
                                  F.lit(0).cast("decimal(16,6)"), offset)
    return F.when(s.rlike(ZONED_STAMP_RE) & offset.isNotNull(), ts)


def wall_clock_to_instant(c: str | Column, zone: str = "UTC") -> Column:
    """The instant at which clocks in ``zone`` showed the wall-clock time ``c``.

    In the repeated hour after clocks go back the earlier instant is chosen.
    """
    local = col(c)
    if zone in ("UTC", "GMT", "Z", "+00:00"):
        return local.cast("timestamp")
    return F.to_utc_timestamp(local.cast("timestamp"), zone)


def instant_to_wall_clock(c: str | Column, zone: str) -> Column:
    """The wall-clock time (``TIMESTAMP_NTZ``) shown in ``zone`` at instant ``c``."""
    ts = col(c)
    if zone in ("UTC", "GMT", "Z", "+00:00"):
        return ts.cast("timestamp_ntz")
    return F.from_utc_timestamp(ts, zone).cast("timestamp_ntz")


def floor_minute(c: str | Column) -> Column:
    """Drop seconds and smaller units, keeping the input's type (never rounds up)."""
    ts = col(c)
    return F.date_trunc("minute", ts)


def floor_minute_ntz(c: str | Column) -> Column:
    """Wall-clock minute of a wall-clock time, as ``TIMESTAMP_NTZ``."""
    return F.date_trunc("minute", col(c).cast("timestamp")).cast("timestamp_ntz")


def minute_ms(c: str | Column) -> Column:
    """Epoch milliseconds of the start of the minute holding ``c``.

    Wall-clock inputs are read as UTC; the result is always a multiple of 60000.
    """
    return F.unix_millis(F.date_trunc("minute", col(c).cast("timestamp")))


def minute_text(c: str | Column) -> Column:
    """Compact text key of a minute: year, month minus one, day, hour, minute,
    unpadded and unseparated (2024-11-05 09:07 gives ``202410597``).

    Different minutes can share a key (1 Jan 15:11 and 11 Jan 5:11).
    """
    ts = col(c)
    return F.concat(F.year(ts).cast("string"), (F.month(ts) - 1).cast("string"),
                    F.dayofmonth(ts).cast("string"), F.hour(ts).cast("string"),
                    F.minute(ts).cast("string"))
