"""Text tests and lenient number parsing as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JVM whitespace characters: tab, line feed, vertical tab, form feed,
# carriage return, the four information separators U+001C-U+001F, space,
# U+1680, U+2000-U+2006, U+2008-U+200A, the line and paragraph separators
# U+2028 and U+2029, U+205F and the ideographic space U+3000.  The no-break
# spaces U+00A0, U+2007 and U+202F are not whitespace.
JVM_WHITESPACE = ("\t\n\u000b\f\r\u001c\u001d\u001e\u001f \u1680"
                  "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a"
                  "\u2028\u2029\u205f\u3000")

_INT_TEXT = r"^[+-]?[0-9]+\z"


def not_blank(c: Column) -> Column:
    """True when the text holds a non-whitespace character; null and blank give false.

    Stripping the whitespace set from both ends is a plain string scan (no
    regex), and the `<> ''` test beside it spares most empty values the scan.
    """
    return F.coalesce((c != F.lit("")) & (F.btrim(c, F.lit(JVM_WHITESPACE)) != F.lit("")), F.lit(False))


def is_blank(c: Column) -> Column:
    return ~not_blank(c)


def lenient_int(c: Column) -> Column:
    """Parse text as a 32-bit int the way a strict integer parser would.

    Only an optional sign and ASCII digits are accepted (no spaces, decimals,
    exponents or hex); anything else, or an overflowing value, becomes 0.
    """
    return F.coalesce(F.when(c.rlike(_INT_TEXT), c.try_cast("int")), F.lit(0))


def is_int(c: Column) -> Column:
    """True where `lenient_int` reads the text as a number."""
    return F.coalesce(c.rlike(_INT_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


# What a JVM number parser accepts: NaN, Infinity, decimal numbers and hexadecimal ones with a binary exponent.
_DOUBLE_TEXT = (r"^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
                r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)[\x00-\x20]*\z")


def is_double(c: Column) -> Column:
    """True where `lenient_double` reads the text as a number."""
    return F.coalesce(c.rlike(_DOUBLE_TEXT), F.lit(False))


def lenient_double(c: Column) -> Column:
    """Parse text as a double: sign, decimals, exponent, surrounding whitespace,
    NaN and Infinity are accepted; null or unparseable text becomes 0.0.

    Spark's cast also accepts spellings such as 'inf' or 'nan'; a JVM parser
    does not, so those become 0.0.  The check runs only for the rare values
    that cast to NaN or an infinity.
    """
    x = c.try_cast("double")
    special = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.coalesce(F.when(special & ~c.rlike(_DOUBLE_TEXT), F.lit(0.0)).otherwise(x), F.lit(0.0))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def text_or_empty(c: Column) -> Column:
    """Null text reported as the empty string."""
    return F.coalesce(c, F.lit(""))


def real_time(c: Column) -> Column:
    """The text 'yyyy-MM-dd HH:mm:ss' as a local time; null unless such a date and time exist."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), c.try_cast("timestamp_ntz"))
