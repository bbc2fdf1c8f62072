"""String expressions that handle all Unicode whitespace, not just ASCII."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace."""
    return regexp_replace(text, f"{SPACE}+", "")


def words(text: Column | str, min_length: int = 1) -> Column:
    """Split on whitespace and return the tokens of at least ``min_length`` code points, in their original order."""
    return regexp_extract_all(text, lit(f"{NON_SPACE}{{{min_length},}}"), 0)


def has_word(text: Column | str, min_length: int = 1) -> Column:
    """Check whether ``words`` would return at least one token. Null input gives false."""
    return coalesce(regexp_like(text, lit(f"{NON_SPACE}{{{min_length}}}")), lit(False))


def first_word(text: Column | str) -> Column:
    """Return the first whitespace-delimited token, or null if there is none."""
    return regexp_substr(text, lit(f"{NON_SPACE}+"))
