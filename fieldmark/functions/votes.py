"""Column expressions for combining binary votes into an ensemble prediction."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, try_divide

from fieldmark.functions.values import as_column

MEMBER_NAMES = ("tree", "forest", "boosted", "logistic")
VOTE_COLUMNS = tuple(f"{member}_vote" for member in MEMBER_NAMES)

# Prediction column name for each member and for the ensemble.
PREDICTION_COLUMNS = {**dict(zip(MEMBER_NAMES, VOTE_COLUMNS)), "ensemble": "prediction"}


def total(columns: Iterable[Column | str]) -> Column:
    """Sum one or more columns row-wise, from left to right."""
    return reduce(add, map(as_column, columns))


def mean_vote(positive_votes: Column | str, num_voters: Column | str) -> Column:
    """Return the fraction of "present" votes, or 0 if there are no voters."""
    return coalesce(try_divide(positive_votes, num_voters), lit(0.0))


def majority_vote(positive_votes: Column | str, num_voters: Column | str) -> Column:
    """Return 1 if the mean vote is at least 0.5, otherwise 0. Ties resolve to "present"."""
    return (mean_vote(positive_votes, num_voters) >= 0.5).cast("int")


def ensemble_prediction(positive_votes: Column | str) -> Column:
    """Return the ensemble prediction given the number of members that vote "present"."""
    return majority_vote(positive_votes, lit(len(MEMBER_NAMES)))


def explode_predictions() -> Column:
    """Unpivot the member and ensemble predictions into five ``(model, predicted)`` rows."""
    return explode(
        create_map(
            *(
                expr
                for model, column in PREDICTION_COLUMNS.items()
                for expr in (lit(model), col(column))
            )
        )
    ).alias("model", "predicted")
