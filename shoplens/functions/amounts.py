"""Money parsing: plain decimal text to an exact DECIMAL(18,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.schemas import AMOUNT_TYPE

# Optional sign, digits, optional point followed by digits; nothing else.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_amount(text: Column | str) -> Column:
    """Plain decimal text rounded half up to cents; anything else, or an overflow, is NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(AMOUNT_TYPE))
