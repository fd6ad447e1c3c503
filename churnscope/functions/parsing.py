"""Parsing rules for raw export values and raw header names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def trimmed(col: Column) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_plain_decimal(col: Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return trimmed(col).rlike(PLAIN_DECIMAL)


def parse_price(col: Column) -> Column:
    """Price text to double; anything but a plain decimal becomes 0.0.

    Comma decimals, currency signs, "n/d", empty text and null all become
    0.0, so a dirty price never raises under ANSI casts.
    """
    text = trimmed(col)
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double")).otherwise(
        F.lit(0.0)
    )


def count_or_zero(col: Column) -> Column:
    """Integer measure with null (and unparsable text) coerced to 0."""
    return F.coalesce(col.try_cast("bigint"), F.lit(0).cast("bigint"))


def double_or_zero(col: Column) -> Column:
    """Double with null and NaN coerced to 0.0."""
    as_double = col.try_cast("double")
    return F.coalesce(F.nanvl(as_double, F.lit(None).cast("double")), F.lit(0.0))


def normalize_header(name: str) -> str:
    """Normalise a raw header name to the engine's column name.

    In this order: trim white space; lower case; each space to '_'; remove
    '(', ')', '$' and '%'; runs of '_' to one; strip trailing '_'. A leading
    '_' stays, so '% Uso' becomes '_uso'.
    """
    out = name.strip().lower().replace(" ", "_")
    out = re.sub(r"[()$%]", "", out)
    out = re.sub(r"_+", "_", out)
    return out.rstrip("_")
