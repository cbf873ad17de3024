"""Label and target expressions.

All three keep a null where the source cannot say: a null or unknown (0)
year, or a null income. Model fitting later rejects such rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERA_CUT = 1965
NEGATIVE_INCOME = "<=50K"
#: Everything that counts as white space around a value, no-break and other wide spaces included.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def stripped(text: Column | str) -> Column:
    """The text without white space at either end."""
    return F.trim(text, F.lit(WHITE_SPACE))


def known_year(year: Column | str = "year") -> Column:
    y = F.col(year) if isinstance(year, str) else year
    return y.isNotNull() & (y != 0)


def era_label(year: Column | str = "year", cut: int = ERA_CUT) -> Column:
    """1.0 from ``cut`` on (the cut itself included), 0.0 before, null when unknown."""
    y = F.col(year) if isinstance(year, str) else year
    return F.when(known_year(y), (y >= cut).cast("double"))


def year_target(year: Column | str = "year") -> Column:
    """The release year as a double; null when unknown."""
    y = F.col(year) if isinstance(year, str) else year
    return F.when(known_year(y), y.cast("double"))


def income_label(income: Column | str = "income", negative: str = NEGATIVE_INCOME) -> Column:
    """0.0 for exactly the negative class after trimming, 1.0 for any other text.

    Matching is case-sensitive, so ``<=50K.`` and ``<=50k`` are positives.
    """
    s = F.col(income) if isinstance(income, str) else income
    return F.when(s.isNotNull(), (stripped(s) != F.lit(negative)).cast("double"))
