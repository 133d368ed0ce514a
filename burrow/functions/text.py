"""Text cleaning with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters stripped from the ends of text fields: the characters Python's
# str.strip() removes (ASCII space, tab, newline, carriage return, vertical tab, form feed,
# U+001C..U+001F, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F,
# U+3000).
WHITESPACE = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
              + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included; null stays null."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_zip_text(c: Column) -> Column:
    """Stripped zip code text, null when the source is null or the placeholder ``0``."""
    s = strip_ws(c)
    return F.when(s != F.lit("0"), s)
