"""Text cleaning expressions.

Title-casing follows Python's ``str.title``: a letter is upper-cased when it starts the
value or follows a non-letter, lower-cased otherwise (``1-URGENT`` -> ``1-Urgent``,
``o'neil`` -> ``O'Neil``).  Spark's ``initcap`` only starts words after a space, so the
value is split in front of every letter that follows a non-letter and each piece is
capitalised.  Everything stays a built-in expression, so it runs inside codegen stages
on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text cells that mean "missing" in a delivered workbook.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None"]

# Characters Python's str.strip() removes: the Unicode white space characters.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Zero-width split point: a letter right after a non-letter.
_WORD_START = r"(?<=\P{L})(?=\p{L})"
# Values where initcap and Python's title agree: ASCII letters and single spaces only.
_PLAIN = r"^[A-Za-z]+( [A-Za-z]+)*$"
# Values that stripping and title-casing leave as they are.
_TITLED = r"^[A-Z][a-z]*( [A-Z][a-z]*)*\z"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.trim(c, F.lit(WHITESPACE))


def python_title(c: Column) -> Column:
    """Title-case like Python's ``str.title`` (without stripping)."""
    pieces = F.split(F.lower(c), _WORD_START)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def title_case_text(c: Column) -> Column:
    """Strip surrounding Unicode blanks, then title-case; NULL stays NULL.

    Most categorical values are delivered in title case and stay as they are.  Others made only
    of ASCII letters and spaces take ``initcap``, which agrees with ``str.title`` there and stays
    in generated code; the rest take the exact word-split path.
    """
    s = strip_unicode(c)
    return F.when(c.rlike(_TITLED), c).when(s.rlike(_PLAIN), F.initcap(s)).otherwise(python_title(s))


def missing_token_to_null(c: Column) -> Column:
    """Map the usual missing-value spellings of a text cell to NULL (exact match)."""
    return F.when(~c.isin(MISSING_TOKENS) | c.isNull(), c)
