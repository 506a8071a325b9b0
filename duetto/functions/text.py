"""Text normalisation used to compare names and titles loosely.

Spark's ``lower`` is a per-character lower-casing, not Unicode case folding (it
keeps ``ß`` apart from ``ss``), and ``trim`` strips only the space character. The
folds below therefore run as Arrow-batched pandas UDFs on Python's
``str.casefold`` and Unicode white space. They are only used on the few columns
that need loose comparison; every count and join stays on exact strings.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _fold_title(values: pd.Series) -> pd.Series:
    return values.map(lambda s: None if s is None else s.casefold().strip(), na_action="ignore")


@F.pandas_udf(StringType())
def _fold_name(values: pd.Series) -> pd.Series:
    return values.map(lambda s: None if s is None else " ".join(s.casefold().split()), na_action="ignore")


def _without_marks(name: str) -> str:
    letters = unicodedata.normalize("NFD", name.casefold())
    return " ".join("".join(c for c in letters if unicodedata.category(c)[0] != "M").split())


@F.pandas_udf(StringType())
def _fold_marks(values: pd.Series) -> pd.Series:
    return values.map(_without_marks, na_action="ignore")


def fold_marks(col: Column) -> Column:
    """fold_name without accents and other marks: canonical decomposition, category M removed."""
    return _fold_marks(col)


def fold_title(col: Column) -> Column:
    """Unicode case folding plus trimming of surrounding white space."""
    return _fold_title(col)


def fold_name(col: Column) -> Column:
    """Unicode case folding, trimming, and runs of white space collapsed to one space."""
    return _fold_name(col)


def trim_space(col: Column) -> Column:
    """Strip Unicode white space at both ends, on the JVM."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
