"""Column expressions shared by the cleaning and reporting operators (all JVM-side built-ins)."""

from ledgerline.functions.dates import parse_date_text
from ledgerline.functions.numeric import pct_of, round_to, ratio
from ledgerline.functions.text import missing_token_to_null, python_title, strip_unicode, title_case_text

__all__ = [
    "parse_date_text", "pct_of", "round_to", "ratio",
    "missing_token_to_null", "python_title", "strip_unicode", "title_case_text",
]
