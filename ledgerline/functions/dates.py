"""Order-date parsing.

Accepted forms, tried in order on the stripped text (each must cover the whole text):

* ``yyyy-M-d`` with an optional time of day (``2013-07-06 00:00:00``), the time dropped
* ``M/d/yyyy`` (month first)
* ``MMMM d, yyyy`` (``March 5, 2020``)

Impossible dates, bare numbers (spreadsheet serials) and other text become NULL;
``try_to_date`` never throws, so a bad cell cannot fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_unicode

# Date patterns accepted for order dates, in the order they are tried.
DATE_PATTERNS = ["yyyy-M-d[ H:m[:s]]", "M/d/yyyy", "MMMM d, yyyy"]

# Shape guards: the parser accepts years longer than four digits; the accepted forms do not.
_SHAPES = [
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?$",
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    r"^\p{L}+ [0-9]{1,2}, [0-9]{4}$",
]

# Dates written in full, whose first ten characters a plain cast reads as the parser would, much faster.
_FULL = r"^[12][0-9]{3}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def parse_date_text(c: Column, patterns: list[str] | None = None) -> Column:
    """Parse date text by the first pattern that fits; NULL when none does."""
    text = strip_unicode(c)
    if patterns is not None:
        return F.coalesce(*[F.try_to_date(text, p) for p in patterns])
    # Each form has its own separator, so a cheap test picks the one pattern to try.
    iso, us, named = [F.when(text.rlike(shape), F.try_to_date(text, p)) for shape, p in zip(_SHAPES, DATE_PATTERNS)]
    full = F.substring(c, 1, 10).try_cast("date")
    return F.when(c.rlike(_FULL), full).when(text.contains("-"), iso).when(text.contains("/"), us).when(text.contains(","), named)
