"""Masking of customer names and phone numbers before anything is stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_MASK = "**"
PHONE_MASK = "****"
PHONE_LENGTH = 11


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_name(name: Column | str) -> Column:
    """First character (one code point, blanks included) followed by two asterisks.

    An empty or missing name gives NULL.
    """
    c = _col(name)
    return F.when(F.length(c) > 0, F.concat(F.substring(c, 1, 1), F.lit(NAME_MASK)))


def mask_phone(phone: Column | str) -> Column:
    """Characters 1-3, four asterisks, then characters 8-11; NULL when shorter than 11."""
    c = _col(phone)
    return F.when(F.length(c) >= PHONE_LENGTH,
                  F.concat(F.substring(c, 1, 3), F.lit(PHONE_MASK), F.substring(c, 8, 4)))
