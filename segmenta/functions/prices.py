"""Reading price text as a number.

Prices arrive as text such as ``39900.0``, ``1.5E7``, `` 25000``, ``12,900`` or
``N/A``. A price is a number when, trimmed of white space, it is a decimal
number with an optional sign and exponent; anything else (including ``NaN`` and
``Infinity``, which a plain cast accepts) is no price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal with optional fraction and exponent, checked on the trimmed text.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(c) -> Column:
    s = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def price_value(c="price") -> Column:
    """Price text as a double, NULL when it is not a decimal number."""
    t = trimmed(c)
    # Trimming removed any final newline, so the pattern's $ means end of text.
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_bad_price(c="price") -> Column:
    """A non-NULL price that is not a number."""
    s = F.col(c) if isinstance(c, str) else c
    return s.isNotNull() & price_value(s).isNull()
