"""Prepare checklists as model input.

A row is *usable* if none of its 16 features is invalid, and an *example* if it also has a count for
the target species. Features are stored in a single ``array<double>`` column named ``features``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    isnotnull,
    lit,
    nanvl,
    transform,
    when,
    zeroifnull,
)

from fieldmark.frames import with_columns_evaluated_once
from fieldmark.functions import sampling
from fieldmark.functions.values import parse_feature_value, presence_label, to_exact_int
from fieldmark.layout import (
    CATEGORY_ARITY,
    DEFAULT_SPECIES,
    EVENT_ID,
    FEATURES,
    MONTHS,
    FEATURE_INDEX,
    UNKNOWN,
    check_species,
)

# Limits length to prevent overflow and rejects letters that a cast accepts, as in "1f" or "NaN".
_PLAIN_DECIMALS_PATTERN = r"^[-0-9.,?]{0,300}+\z"


def parse_features(df: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Parse the ``feature_texts`` array into ``features``: ``missing`` if missing, NaN if invalid.

    Nearly all rows contain only plain decimals and ``?``. A fast path detects them with one regex
    match per row and applies a single compiled cast, taking half the time of per-field parsing.
    """
    fill_value = "NaN" if missing is None else repr(missing)
    filled = transform(
        "feature_texts", lambda text: when(text == UNKNOWN, fill_value).otherwise(text)
    )
    is_plain = concat_ws(",", "feature_texts").rlike(_PLAIN_DECIMALS_PATTERN)
    cast_df = df.withColumn("_cast", when(is_plain, filled.try_cast("array<double>")))
    # A failed cast leaves a null, so array_contains returns null, not false, for an absent value.
    cast_succeeded = ~array_contains("_cast", math.inf)
    fast_path = nans_to_nulls("_cast") if missing is None else col("_cast")
    fallback = transform(
        "feature_texts", lambda text: parse_feature_value(text, missing)
    )
    return with_columns_evaluated_once(
        cast_df, features=when(cast_succeeded, fast_path).otherwise(fallback)
    ).drop("_cast")


def nans_to_nulls(array_column: str) -> Column:
    """Replace NaN with null in an array of doubles."""
    return transform(array_column, lambda value: nanvl(value, lit(None)))


def first_invalid_slot() -> Column:
    """Return the index of the first invalid value in ``features``, or -1 if there is none."""
    return (array_position("features", math.nan) - 1).cast("int")


def has_valid_features() -> Column:
    """Return whether ``features`` contains no invalid values."""
    return first_invalid_slot() < 0


def feature(name: str) -> Column:
    """Select an element of ``features`` by feature name."""
    return col("features")[FEATURE_INDEX[name]]


def feature_columns() -> list[Column]:
    """Expand ``features`` into 16 named columns."""
    return [expr(f"features[{slot}] AS {name}") for name, slot in FEATURE_INDEX.items()]


def zero_invalid_codes() -> Column:
    """Return ``features`` with invalid categorical codes replaced by 0."""
    return array(
        *(
            (
                zeroifnull(to_exact_int(feature(name), range(CATEGORY_ARITY[name])))
                if name in CATEGORY_ARITY
                else feature(name)
            )
            for name in FEATURES
        )
    )


def month_or_zero() -> Column:
    """Return the month from ``features``, or 0 if it is not an integer from 1 to 12."""
    return coalesce(to_exact_int(feature("obs_month"), MONTHS), lit(0))


def species_label(species: int = DEFAULT_SPECIES) -> Column:
    """Return the presence label for a species, treating an unlisted species as a count of 0."""
    position = array_position("species_counts.species_no", check_species(species)).cast(
        "int"
    )
    species_count = get("species_counts.tally", position - 1)
    return when(position == 0, 0).otherwise(presence_label(species_count))


def with_features(checklists: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Add ``features`` to every checklist, without filtering out invalid rows."""
    raw_features = expr(f"array({', '.join(FEATURES)})")
    return parse_features(checklists.withColumn("feature_texts", raw_features), missing)


def filter_usable_rows(checklists: DataFrame) -> DataFrame:
    """Add ``features`` and drop checklists with invalid feature values."""
    return with_features(checklists).filter(has_valid_features())


def filter_labeled_rows(
    checklists: DataFrame, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Add ``label`` and keep the checklists that have a count for the species."""
    return with_columns_evaluated_once(checklists, label=species_label(species)).filter(
        isnotnull("label")
    )


def build_examples(checklists: DataFrame, species: int = DEFAULT_SPECIES) -> DataFrame:
    """Add ``label`` and ``features``, keeping only checklists where both are valid."""
    return filter_usable_rows(filter_labeled_rows(checklists, species))


def with_split(df: DataFrame, seed: int = sampling.SEED) -> DataFrame:
    """Add ``bucket`` (0 to 99), ``subset`` (train or test) and ``fold`` (null for test rows)."""
    is_training = col("bucket") < sampling.TRAIN_PERCENT
    return with_columns_evaluated_once(
        df, bucket=sampling.split_bucket(EVENT_ID, seed)
    ).withColumns(
        {
            "subset": when(is_training, "train").otherwise("test"),
            "fold": when(is_training, sampling.fold_id(EVENT_ID, seed)),
        }
    )


def is_train() -> Column:
    """Return whether ``with_split`` assigned the row to the training set."""
    return col("subset") == "train"


def is_test() -> Column:
    """Return whether ``with_split`` assigned the row to the test set."""
    return col("subset") == "test"


def leave_fold_out(df: DataFrame, fold: int) -> DataFrame:
    """Return the training rows, excluding the given fold."""
    return df.filter(col("fold") != fold)


def used_as(holdout_fold: int) -> Column:
    """Return a row's role when one fold is held out: ``fit``, ``spare`` (that fold) or ``test``."""
    return (
        when(is_test(), "test")
        .when(col("fold") == holdout_fold, "spare")
        .otherwise("fit")
    )
