"""Text clean-up and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020: what a JVM ``String.trim`` removes.
CTL_CLASS = r"[\x00-\x20]"
CTL_CHARS = "".join(chr(i) for i in range(0x21))

# A plain decimal numeral: optional sign, digits with an optional fraction, or
# a bare fraction such as ".70".
DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# A whole number with an optional sign.
INTEGER_RE = r"^[+-]?[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ctl(c: str | Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.trim(col(c), F.lit(CTL_CHARS))


def rstrip_ctl(c: str | Column) -> Column:
    """Remove trailing characters at or below U+0020."""
    return F.rtrim(col(c), F.lit(CTL_CHARS))


def drop_trailing_cr(c: str | Column) -> Column:
    """Remove one trailing carriage return, the remnant of CR LF line ends."""
    return F.regexp_replace(col(c), "\r$", "")


def split_fields(c: str | Column, sep: str = ",") -> Column:
    """Split on every separator and drop trailing empty fields.

    ``"a,,b,,"`` gives ``["a", "", "b"]``. An empty text gives ``[""]``.
    """
    return F.split(F.regexp_replace(col(c), f"{sep}+$", ""), sep, -1)


def parse_decimal(c: str | Column) -> Column:
    """A finite double from a plain decimal numeral, ignoring surrounding
    characters at or below U+0020; ``NULL`` for anything else (``NaN``, ``T``)."""
    s = strip_ctl(c)
    value = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_RE) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_int(c: str | Column) -> Column:
    """An INT from a whole-number numeral, ignoring surrounding characters at or
    below U+0020; ``NULL`` when it is not a whole number or overflows."""
    s = strip_ctl(c)
    return F.when(s.rlike(INTEGER_RE), s.try_cast("int"))


def double_text(c: str | Column) -> Column:
    """Render a double as the shortest decimal that reads back as the same value,
    with at least one digit after the point (``0.0``, ``2.5``,
    ``8.100000000000001``).

    Spark's cast produces exactly this for magnitudes between 1e-3 and 1e7. Its
    scientific form (``-1.25E-5``) has one digit before the point; its digits are
    moved by the exponent, so any finite value comes out whole. Java before 19
    writes some of these with digits too many (2e23 as ``1.9999999999999998E23``),
    so they are rounded where that is shorter and reads back as the same value.
    """
    s = col(c).cast("string")
    for places in (15, 14):
        rounded = F.regexp_replace(F.format_string(f"%.{places}e", col(c)), "0*e[+]?", "E")
        shorter = s.contains("E") & (F.length(rounded) < F.length(s)) & (rounded.try_cast("double") == col(c))
        s = F.when(shorter, rounded).otherwise(s)
    digits = F.regexp_replace(F.regexp_replace(s, "E.*|[-.]", ""), "(?<=.)0+$", "")
    exponent = F.regexp_extract(s, "E(-?[0-9]+)$", 1).try_cast("int")
    rest = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(F.rpad(digits, exponent + 1, F.lit("0")), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    plain = F.concat(F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit("")), F.when(exponent < 0, small).otherwise(large))
    return F.when(s.contains("E"), plain).otherwise(s)
