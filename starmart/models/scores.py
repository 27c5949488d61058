"""Shared scoring helpers for binary classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))


def get_constant_score(train_df: DataFrame, label_col: str) -> float | None:
    """Return a fallback score, or None if the boolean ``label_col`` contains both classes.

    The fallback is the value of the only class present, or 0.5 if there are no labelled rows.
    """
    has_positive, has_negative = (
        not train_df.where(col(label_col) == value).isEmpty() for value in (True, False)
    )
    if has_positive == has_negative:
        return None if has_positive else 0.5
    return float(has_positive)
