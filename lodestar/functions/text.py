"""Text normalization expressed as built-in column expressions (JVM side, codegen)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of the app's regions.
APP_REGIONS = ("United States", "UK", "France", "Germany")

# Canonical spellings of video game genres.
GAME_GENRES = (
    "Action", "Sports", "Misc", "Role-Playing", "Shooter", "Adventure",
    "Racing", "Platform", "Simulation", "Fighting", "Strategy", "Puzzle",
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Text without white space of any kind at both ends."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def squish(c: str | Column) -> Column:
    """Trim and collapse every run of white space to one space."""
    return F.regexp_replace(strip_space(c), r"\s+", " ")


def norm_key(c: str | Column) -> Column:
    """Lower-cased, squished text with 'ё' read as 'е' (matching keys for Russian text)."""
    return F.translate(F.lower(squish(c)), "ё", "е")


def lower_trim(c: str | Column) -> Column:
    return F.lower(strip_space(c))


def canonical(c: str | Column, spellings: Sequence[str]) -> Column:
    """Map a value, matched trimmed and without case, to its canonical spelling.

    Values outside the list are returned trimmed; NULL stays NULL.
    """
    key = lower_trim(c)
    expr = None
    for spelling in spellings:
        cond = key == F.lit(spelling.lower())
        expr = F.when(cond, F.lit(spelling)) if expr is None else expr.when(cond, F.lit(spelling))
    return expr.otherwise(strip_space(c))


def app_region(c: str | Column = "region") -> Column:
    return canonical(c, APP_REGIONS)


def game_genre(c: str | Column = "genre") -> Column:
    return canonical(c, GAME_GENRES)
