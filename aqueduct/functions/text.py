"""Lenient reading of spreadsheet cell text as keys and amounts.

Cells arrive as the text a clerk typed.  Every cell is first stripped of
leading and trailing Unicode white space (spaces, tabs, no-break spaces).
It is then one of:

* missing: null, empty, or one of the placeholder tokens below;
* numeric: an optional sign, digits with an optional decimal part (or a
  decimal part alone) and an optional exponent;
* non-numeric: anything else (``B-12``, ``1,200``, ``inf``, ``1d``).

Keys are truncated toward zero (``12.7`` gives 12); amounts keep their value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheets and their exports use for an empty cell.
MISSING_TOKENS = ("N/A", "NA", "#N/A", "null", "NaN")

# Optional sign, digits with optional fraction or a fraction alone, optional exponent.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# How nearly all keys and amounts are typed; they are read without stripping or any further test.
PLAIN_KEY = r"^[0-9]{1,18}\z"
PLAIN_AMOUNT = r"^[0-9]+(\.[0-9]+)?\z"

# The characters with the Unicode White_Space property: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spacing is kept.

    A plain function call, so the optimizer evaluates it once per row however
    many tests of the same cell use it.
    """
    return F.btrim(c, F.lit(UNICODE_WHITE_SPACE))


def is_missing(c: Column) -> Column:
    """True when the cell is null, blank after stripping, or a placeholder token."""
    s = strip_unicode(c)
    return c.isNull() | (s == "") | s.isin(*MISSING_TOKENS)


def is_numeric(c: Column) -> Column:
    """True when the stripped cell is numeric text (never true for a missing cell)."""
    return F.coalesce(strip_unicode(c).rlike(NUMERIC_PATTERN), F.lit(False))


def is_non_numeric(c: Column) -> Column:
    """True when the cell holds text that is neither missing nor numeric."""
    return F.when(c.rlike(PLAIN_AMOUNT), F.lit(False)).otherwise(~is_missing(c) & ~is_numeric(c))


def parse_amount(c: Column) -> Column:
    """Numeric text as a double; missing and non-numeric cells give 0.0."""
    value = strip_unicode(c).try_cast("double")
    return F.when(c.rlike(PLAIN_AMOUNT), c.try_cast("double")).when(is_numeric(c), value).otherwise(F.lit(0.0))


def _scaled_digits(s: Column) -> tuple[Column, Column]:
    """Of numeric text with an exponent: its digits without the point, and how many of them lie before the moved point."""
    mantissa = F.split(F.regexp_replace(s, "[+-]?([0-9.]+)[eE].*", "$1"), r"\.")
    whole, fraction = F.get(mantissa, F.lit(0)), F.coalesce(F.get(mantissa, F.lit(1)), F.lit(""))
    return F.concat(whole, fraction), F.length(whole) + F.regexp_extract(s, "[eE](.*)$", 1).try_cast("long")


def _typed_key(c: Column) -> Column:
    """:func:`parse_key` for text of any kind."""
    s = strip_unicode(c)
    whole = F.substring_index(s, ".", 1)
    plain = F.when(whole.isin("", "+", "-"), F.lit(0).cast("long")).otherwise(whole.try_cast("long"))
    digits, before = _scaled_digits(s)
    significant = F.ltrim(digits, F.lit("0"))
    before = before - F.length(digits) + F.length(significant)  # as leading zeros went
    kept = F.rpad(significant, before.cast("int"), "0")  # cuts or fills
    scaled = (F.when((significant == "") | (before <= 0), F.lit(0).cast("long"))
              .when(before <= 19, F.concat(F.when(s.startswith("-"), "-").otherwise(""), kept).try_cast("long")))
    return F.when(is_numeric(c), F.when(F.lower(s).contains("e"), scaled).otherwise(plain))


def parse_key(c: Column) -> Column:
    """Numeric text truncated toward zero to a long; null for missing or non-numeric text, and beyond a long's range.

    The digits before the point are taken as they stand, so a key of any length keeps
    all of them and is never rounded.  The long rule for unusual text is applied through an array
    of one: it then stays out of the code generated for a table's rows, which Java would
    otherwise find too long to compile and interpret for every row.
    """
    unusual = F.get(F.transform(F.array(c), _typed_key), F.lit(0))
    return F.when(c.rlike(PLAIN_KEY), c.try_cast("long")).otherwise(unusual)


def parse_key_or_zero(c: Column) -> Column:
    """Like :func:`parse_key`, but a missing cell becomes 0 (the link sheet's convention)."""
    return F.when(is_missing(c), F.lit(0).cast("long")).otherwise(parse_key(c))


def is_fractional(c: Column) -> Column:
    """True when numeric text has a non-zero fractional part, such as ``12.7``, however small."""
    s = strip_unicode(c)
    digits, before = _scaled_digits(s)
    significant = F.ltrim(digits, F.lit("0"))
    before = before - F.length(digits) + F.length(significant)
    scaled = (significant != "") & (before < F.length(F.rtrim(significant, F.lit("0"))))
    return is_numeric(c) & F.when(F.lower(s).contains("e"), scaled).otherwise(s.rlike(r"\.[0-9]*[1-9]"))
