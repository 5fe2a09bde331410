"""Number parsing rules for counts that arrive as text."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _decimal_digit_tables() -> tuple[str, str]:
    """All Unicode decimal digits (category Nd) outside ASCII, and the ASCII
    digit each stands for, as two aligned strings for ``translate``.  Built
    from the Unicode database by rule rather than listed by hand."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def decimal_text_to_long(text: Column) -> Column:
    """Text of decimal digits of any script (``'007'`` -> 7, ``'１２'`` -> 12)
    to a long; NULL for empty text, signs, spaces, separators or anything
    else, and NULL beyond the long range."""
    src, dst = _decimal_digit_tables()
    ascii_digits = F.translate(text, src, dst)
    return F.when(text.rlike(r"\A\p{Nd}+\z"),
                  ascii_digits.try_cast("bigint"))


def leading_integer(text: Column) -> Column:
    """Leading integer of a text, read the way JavaScript's ``parseInt``
    reads it: optional white space, optional sign, then ASCII digits up to
    the first other character.  ``'1,234 人'`` -> 1, ``'52人'`` -> 52; NULL
    without leading digits."""
    digits = F.regexp_extract(text, r"(?U)\A\s*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))
