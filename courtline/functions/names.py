"""Name handling for player lookups by free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_tokens(c: Column | str) -> Column:
    """Split text on runs of white space (spaces, tabs, newlines); NULL stays NULL, '' gives []."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(c, F.lit(r"\S+"), 0)


def first_token(tokens: Column) -> Column:
    return F.try_element_at(tokens, F.lit(1))


def second_token(tokens: Column) -> Column:
    return F.try_element_at(tokens, F.lit(2))
