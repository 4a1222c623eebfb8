"""Column expressions for the delimited text fields of the inputs.

Genre, favourite and actor lists arrive as comma-separated text with stray
white space. Tokens are the comma parts with leading and trailing white space
removed, where white space means what Python's ``str.strip`` removes: Unicode
white space plus the information separators U+001C..U+001F. Case, order,
repeats and empty parts survive unless a function says otherwise.

Everything here is a built-in Spark expression (regular expressions and array
functions), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; (?U) makes \s match all Unicode white space.
_WS = r"[\s\x1c-\x1f]"
EDGE_WHITESPACE = r"(?U)^" + _WS + r"+|" + _WS + r"+$"
SEPARATOR_WITH_WHITESPACE = r"(?U)" + _WS + r"*," + _WS + r"*"

# A plain decimal or scientific number with an optional sign: 101, -5, 95.5,
# .5, 1e2. Anything else (NaN, inf, 9d, 1h30, 85,5, 90 min) is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text values that stand for a missing value in the inputs' quality checks.
MISSING_MARKERS = ("\\N", "NA", "NaN")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip``."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def split_tokens(c) -> Column:
    """Split at every comma and strip each part; null text gives null.

    ``a,,b,`` gives ``[a, '', b, '']``; empty text gives ``['']``. White space
    around every comma and at both ends is removed first, which equals
    stripping each part, and keeps the expression free of lambdas.
    """
    compact = F.regexp_replace(strip_ws(c), SEPARATOR_WITH_WHITESPACE, ",")
    return F.split(compact, ",", -1)


def nonempty_tokens(c) -> Column:
    """Tokens with empty parts dropped; null text gives null."""
    return F.array_remove(split_tokens(c), "")


def token_set(c) -> Column:
    """Distinct tokens, empty parts kept; null text gives an empty array."""
    return F.coalesce(F.array_distinct(split_tokens(c)), F.array().cast("array<string>"))


def nonempty_token_set(c) -> Column:
    """Distinct non-empty tokens; null text gives an empty array."""
    return F.coalesce(F.array_distinct(nonempty_tokens(c)), F.array().cast("array<string>"))


def signature(tokens: Column) -> Column:
    """Sorted distinct tokens: the set a genre list stands for."""
    return F.sort_array(F.array_distinct(tokens))


def is_blank(c) -> Column:
    """True for text that is empty after stripping white space."""
    return strip_ws(c) == F.lit("")


def parse_number(c) -> Column:
    """The number a text denotes, or null for junk, markers and null."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def canonical_list(c) -> Column:
    """Rewrite a comma list as non-empty stripped tokens joined by ', '."""
    return F.when(_col(c).isNotNull(), F.array_join(nonempty_tokens(c), ", "))
