"""Column expressions on text that run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def word_array(text: Column) -> Column:
    """Words between ASCII white space; an empty array for null, empty and blank texts."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")) \
        .otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.size(word_array(text)).cast("long")
