"""Text normalization used to match countries and localities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping the ends of a text: ASCII
# space and controls \t \n \v \f \r, the file, group, record and unit
# separators U+001C-U+001F, next line U+0085, no-break space U+00A0, ogham
# space U+1680, the spaces U+2000-U+200A, line and paragraph separators
# U+2028-U+2029, narrow no-break space U+202F, medium mathematical space U+205F
# and the ideographic space U+3000.
WHITE_SPACE = ("\u0020\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0085\u00a0"
               "\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    ``btrim`` with a character set is a plain scan, no regular expression.
    """
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def normalize_name(c: Column | str) -> Column:
    """Stripped and lower-cased text; accents stay significant."""
    return F.lower(strip_space(c))


def matchable(norm: Column) -> Column:
    """A normalized text can match only when it is neither null nor empty."""
    return norm.isNotNull() & (F.length(norm) > 0)


def match_key(c: Column | str) -> Column:
    """Normalized text, or null when it can never match anything."""
    norm = normalize_name(c)
    return F.when(matchable(norm), norm)
