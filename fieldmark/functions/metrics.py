"""Column expressions for probabilities, losses and evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from fieldmark.functions.values import as_column


def sigmoid(score: Column | str) -> Column:
    """Apply the logistic function, mapping any score to the range [0, 1]."""
    return 1 / (1 + exp(-as_column(score)))


def log_loss(score: Column | str, label: Column | str) -> Column:
    """Compute log loss (natural log) from a logit, in a stable form that avoids overflow."""
    margin = as_column(score) * (1 - 2 * as_column(label))
    return greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def sum_if(value: Column | str, condition: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def precision_and_recall() -> dict[str, Column]:
    """Compute precision and recall from columns ``true_pos``, ``false_pos`` and ``false_neg``."""
    true_pos = col("true_pos")
    return {
        "precision": try_divide(true_pos, true_pos + col("false_pos")),
        "recall": try_divide(true_pos, true_pos + col("false_neg")),
    }


def accuracy_report(correct: Column | str, total: Column | str) -> Column:
    """The scorer's line, such as ``Accuracy= 0.880000``; null if ``total`` is 0.

    The division is decimal so that an exact half is always rounded up.
    """
    ratio = try_divide(
        *(as_column(count).cast("decimal(19,0)") for count in (correct, total))
    )
    return concat(lit("Accuracy= "), F.round(ratio, 6).cast("string"))
