"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# Ogham space mark, en quad through hair space (U+2000..U+200A), line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_SPACE_CLASS = "[" + UNICODE_WHITE_SPACE + "]+"


def strip_space(col) -> Column:
    """Remove leading and trailing white space of every Unicode kind.

    Inner text and case are kept; a value of only white space becomes ``''``
    and NULL stays NULL.  ``F.trim`` alone strips ASCII spaces only.
    """
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITE_SPACE))


def normalize_name(col) -> Column:
    """Company name key for entity resolution: stripped, inner white-space runs
    collapsed to one space, Unicode lower case."""
    stripped = strip_space(col)
    return F.lower(F.regexp_replace(stripped, _SPACE_CLASS, " "))
