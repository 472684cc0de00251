"""Rain amounts written with a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainline.functions.text import col, parse_decimal


def amount_fields(fields: Column) -> Column:
    """The fields after the stamp (field 1) of a split observation line."""
    return F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))


def decimal_comma_amount(fields: Column) -> Column:
    """Amount of an observation from its fields after the stamp.

    No field gives 0.0, one field is the amount, two fields are the integer and
    fraction parts of a decimal comma (``0,03``), and more fields give 0.0.
    ``NULL`` when a used field is not a finite decimal.
    """
    n = F.size(fields)
    return (F.when(n == 0, F.lit(0.0))
            .when(n == 1, parse_decimal(F.get(fields, 0)))
            .when(n == 2, parse_decimal(F.concat(F.get(fields, 0), F.lit("."), F.get(fields, 1))))
            .otherwise(F.lit(0.0)))


def scale_with_default(c: str | Column, factor: float = 10.0, default: float = 0.0) -> Column:
    """``c * factor`` in double arithmetic, unrounded; ``default`` where ``c`` is NULL."""
    return F.coalesce(col(c).cast("double") * F.lit(float(factor)), F.lit(float(default)))
