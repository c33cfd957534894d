"""Row cleaning: incomplete rows, blank markers and re-delivered copies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text values that mark a missing review, compared exactly (case and spaces count).
MISSING_TEXT_MARKERS = ("", "NA")


def complete_condition(df: DataFrame, subset: Sequence[str] | None = None,
                       text_cols: Sequence[str] = (), markers: Sequence[str] = MISSING_TEXT_MARKERS) -> Column:
    """True when no column of ``subset`` (default: all) is null and no text column is a marker."""
    cols = list(subset) if subset is not None else df.columns
    conds = [F.col(c).isNotNull() for c in cols]
    conds += [~F.col(c).isin(*markers) for c in text_cols]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None,
                    text_cols: Sequence[str] = (), markers: Sequence[str] = MISSING_TEXT_MARKERS) -> DataFrame:
    """Drop rows with a null in any column (or in ``subset``), or a marker text.

    Apply it before any projection: a null in a column that later steps do
    not use still drops the row. The null tests reach the Parquet scan as
    pushed filters.
    """
    return df.where(complete_condition(df, subset, text_cols, markers))


def drop_copies(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key; for re-delivered exact copies any one will do.

    A hash aggregate with a map-side partial step, so copies collapse before
    the shuffle.
    """
    return df.dropDuplicates(list(key_cols))


REVIEW_KEY = ("source_file", "row_index")


def clean_reviews(raw: DataFrame, key_cols: Sequence[str] = REVIEW_KEY,
                  text_col: str = "review_text") -> DataFrame:
    """Complete reviews, one row per (source_file, row_index).

    Copies are identical, so filtering before de-duplicating gives the same
    rows and shuffles fewer of them.
    """
    return drop_copies(drop_incomplete(raw, text_cols=[text_col]), key_cols)
