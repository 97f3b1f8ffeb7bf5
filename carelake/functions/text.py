"""Text rules as Spark column expressions (JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() treats as white space: ASCII controls
# \t \n \v \f \r, the file/group/record/unit separators, space, NEL, no-break
# space and the Unicode space separators, line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim removes spaces only)."""
    return F.btrim(c, F.lit(WHITESPACE))


def nullif_empty(c: Column) -> Column:
    """NULL for the empty string, the value otherwise."""
    return F.when(c != F.lit(""), c)


def lower_strip(c: Column) -> Column:
    """Lower-case, then strip; NULL stays NULL."""
    return strip(F.lower(c))


def default_unknown(c: Column, empty_too: bool = False) -> Column:
    """'unknown' for NULL (and for '' when ``empty_too``)."""
    if empty_too:
        return F.coalesce(nullif_empty(c), F.lit("unknown"))
    return F.coalesce(c, F.lit("unknown"))


def fix_encoding(c: Column) -> Column:
    """Undo one layer of UTF-8 read as Latin-1 (``JosÃ©`` to ``José``).

    If every character is at most U+00FF, those code points are taken as bytes;
    when the bytes are valid UTF-8 the decoded text is returned, otherwise (and
    for any text with a wider character) the input is returned unchanged.
    The range test guards ``encode``, which raises on unmappable characters.
    ASCII text, with a byte for each character, needs none of this.
    """
    ascii_only = F.octet_length(c) == F.char_length(c)
    latin1 = c.rlike(r"\A[\x00-\xff]*\z")
    repaired = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.when(ascii_only, c).when(latin1, F.coalesce(repaired, c)).otherwise(c)
