"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: The ASCII white space characters, and a regular-expression class of them.
WHITESPACE = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"
#: A word is a maximal run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole_text(column: str) -> Column:
    """The text of a row, with a missing text as the empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is.

    Text of one byte per character has no other letters, so the much faster ``lower`` does there.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))
