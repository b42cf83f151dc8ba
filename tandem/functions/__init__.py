"""Column expressions shared by the operators: parsing, scoring and time."""

from tandem.functions.scoring import contingency_cells, g2_score, relative_frequency
from tandem.functions.text import (
    WHITESPACE_CLASS,
    entry_line_fields,
    pair_line_fields,
    strip_trailing_spaces,
    tokenize,
)
from tandem.functions.timeparts import utc_date, utc_hour

__all__ = [
    "WHITESPACE_CLASS",
    "contingency_cells",
    "entry_line_fields",
    "g2_score",
    "pair_line_fields",
    "relative_frequency",
    "strip_trailing_spaces",
    "tokenize",
    "utc_date",
    "utc_hour",
]
