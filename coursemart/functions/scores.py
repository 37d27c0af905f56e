"""Score arithmetic. Sums use integer hundredths to avoid rounding errors and overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemart.functions import ColumnOrName, as_column
from coursemart.schema import SCORE_SCALE


def is_valid_score(score: ColumnOrName) -> Column:
    """Check whether `score` is between 0 and 100, inclusive."""
    return as_column(score).between(*SCORE_SCALE)


def hundredths(score: ColumnOrName) -> Column:
    """Convert a score with two decimal places to integer hundredths."""
    return (as_column(score) * 100).cast("long")


def mean_score(score: ColumnOrName) -> Column:
    """Aggregate scores into an unrounded mean (a double) that is independent of partitioning."""
    return F.try_divide(F.sum(hundredths(score)), F.count(score) * 100)
