"""String helpers for words, file names, email addresses and message templates."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property, including non-breaking spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def words(text: ColumnOrName) -> Column:
    """Tokenize text into runs of Unicode letters and digits, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def base_name(path: ColumnOrName) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def stem(path: ColumnOrName) -> Column:
    """Return a path's base name up to its first dot."""
    return F.substring_index(base_name(path), ".", 1)


def email_domain(email: ColumnOrName) -> Column:
    """Extract the lowercase domain after the last ``@``, or return null if there is none.

    Surrounding whitespace and trailing dots are removed.
    """
    domain = F.rtrim(strip(F.lower(F.substring_index(email, "@", -1))), F.lit("."))
    return F.when(as_column(email).contains("@"), null_if_empty(domain))


def render_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, defaulting to the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(as_column(values.get(name, name)).cast("string"))
    return F.concat(*parts)
