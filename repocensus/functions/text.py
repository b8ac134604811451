"""String trimming and matching helpers. Unlike Spark's ``trim``, they handle all Unicode whitespace."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_like

from repocensus.functions.expressions import ColumnOrName

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def unquote(text: ColumnOrName) -> Column:
    """Remove all surrounding single and double quotes."""
    return btrim(text, lit("'\""))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire text matches ``pattern``."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def equals_ignoring_case(text: ColumnOrName, value: str) -> Column:
    """Compare case-insensitively. Avoids ``lower``, which takes seconds per JVM to load the Unicode case tables."""
    return matches(text, f"(?iu){re.escape(value)}")


def is_not_blank(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return regexp_like(text, lit(r"(?U)\S"))
