"""Lenient parsing of dates and prices written as text.

Feeds mix ISO and day-first dates and write prices as ``1850.0``, ``1,500``,
``Rs 1500``, ``NaN`` or ``inf``.  Anything that is not a real calendar day or a
plain decimal number becomes NULL instead of failing the job (ANSI mode
would raise on a bad cast, so only ``try_`` functions are used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cropcast.functions.text import _col, strip_space

ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_DATE = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
PLAIN_NUMBER = "^[+-]?[0-9]+(\\.[0-9]+)?$"


def _whole(pattern: str) -> str:
    """The pattern without the line break that ``$`` allows at the end: what it matches needs no stripping."""
    return pattern.removesuffix("$") + "\\z"


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd``, else day-first ``d/M/yyyy``; impossible days give NULL."""
    c = _col(c)
    s = strip_space(c)
    return (
        F.when(c.rlike(_whole(ISO_DATE)), F.try_to_date(c, "yyyy-MM-dd"))
        .when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(DAY_FIRST_DATE), F.try_to_date(s, "d/M/yyyy"))
    )


def parse_price(c: Column | str) -> Column:
    """A trimmed plain decimal number (sign, digits, optional fraction) as DOUBLE.

    The pattern guard rejects what ``try_cast`` would wrongly accept, such as
    ``inf``, ``NaN`` or ``12d``.
    """
    c = _col(c)
    s = strip_space(c)
    return F.when(c.rlike(_whole(PLAIN_NUMBER)), c.try_cast("double")).when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))
