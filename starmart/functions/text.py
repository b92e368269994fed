"""Text cleaning and the collation used to compare labels."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comparison used for status, payment type, category and state labels: case,
# accents and trailing spaces are ignored, leading spaces count.
LABEL_COLLATION = "UNICODE_CI_AI_RTRIM"

# Labels given to a product without a category, in Portuguese and English.
UNKNOWN_CATEGORY_PT = "inconnu"
UNKNOWN_CATEGORY_EN = "unknown"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Lower-case and strip leading/trailing U+0020 spaces; keep accents.

    Tabs, inner double spaces and other white space are left alone, an empty
    string stays empty and null stays null.
    """
    return F.lower(F.trim(_col(c)))


def blank_to_null(c: str | Column) -> Column:
    """Null for an empty or spaces-only value, otherwise the value untouched."""
    c = _col(c)
    return F.when(F.trim(c) != F.lit(""), c)


def is_blank(c: str | Column) -> Column:
    """True when the value is null, empty or consists only of U+0020 spaces."""
    return F.coalesce(F.trim(_col(c)), F.lit("")) == F.lit("")


@cache
def _accented_letters() -> tuple[str, str]:
    """All characters that Unicode splits into one character and its marks, and these characters."""
    pairs = []
    for code in range(0x80, sys.maxunicode + 1):
        base, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and all(unicodedata.category(m).startswith("M") for m in marks):
            pairs.append((chr(code), base))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def without_accents(c: str | Column) -> Column:
    """The value without accents and other combining marks, letters otherwise as they are."""
    return F.regexp_replace(F.translate(_col(c), *_accented_letters()), r"\p{M}+", "")


def fold(c: str | Column) -> Column:
    """The value under the label collation, for grouping and lookups."""
    return F.collate(_col(c), LABEL_COLLATION)
