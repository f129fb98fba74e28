"""Tokenizing text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(c: Column) -> Column:
    """Tokens of ``c`` split on the space character, empty tokens dropped;
    tabs and other characters stay inside tokens."""
    return F.filter(F.split(c, " ", -1), lambda t: t != "")


def char_at(c: Column, position: int) -> Column:
    """The character (code point) at a 1-based position, empty when too short."""
    return F.substring(c, position, 1)
