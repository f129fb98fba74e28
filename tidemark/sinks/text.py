"""Labelled text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled(body: Column, label: str) -> Column:
    """``label> body``, or the bare body for an empty label."""
    return F.concat(F.lit(f"{label}> "), body) if label else body


def write_lines(df: DataFrame, line: str, folder: str, mode: str = "errorifexists") -> None:
    """One text line per row, files written in parallel into ``folder``."""
    df.select(line).write.mode(mode).text(folder)
