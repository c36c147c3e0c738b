"""Jobs for exploratory analysis of species and features, and baselines for model comparison."""

from pyspark.sql import DataFrame, SparkSession

from fieldmark.layout import DEFAULT_SPECIES
from fieldmark.operators import baselines, features, records
from fieldmark.operators.examples import filter_labeled_rows, with_features, with_split
from fieldmark.operators.species import (
    compute_cooccurrence,
    compute_presence_grid,
    compute_prevalence,
    estimate_reach,
)
from fieldmark.plans.inputs import read_examples
from fieldmark.sources.dictionary import read_dictionary
from fieldmark.sources.tables import read_table


def species_prevalence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute label counts and majority-class accuracy per species to help select targets."""
    return compute_prevalence(
        read_table(spark, tables, "checklists"), read_dictionary(spark, tables)
    )


def presence_grid_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the reporting rate of each species by one-degree grid cell and month."""
    return compute_presence_grid(read_table(spark, tables, "checklists"))


def species_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute co-occurrence metrics to find species reported together more often than by chance."""
    return compute_cooccurrence(read_table(spark, tables, "checklists"))


def species_reach_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct sites and observers reporting each species."""
    return estimate_reach(read_table(spark, tables, "checklists"))


def feature_profile(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Profile the features by label, distinguishing missing values from true zeros."""
    labeled = filter_labeled_rows(read_table(spark, tables, "checklists"), species)
    return features.profile_features(with_features(labeled, missing=None))


def feature_correlations(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Correlate features with each other and the label to find redundant or uninformative ones."""
    return features.compute_correlations(read_examples(spark, tables, species))


def feature_quantiles(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Estimate the edges of 32 quantile bins per feature, the random forest's split resolution."""
    return features.compute_quantiles(read_examples(spark, tables, species))


def feature_drift(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Measure per-feature distribution drift between the training and inference data."""
    labeled, unlabeled = (
        read_table(spark, tables, name) for name in ("labeled_lines", "unlabeled_lines")
    )
    return features.compute_drift(
        records.filter_example_lines(
            records.classify_lines(labeled, species, missing=None)
        ),
        records.parse_usable_records(unlabeled, missing=None),
    )


def site_history_baseline(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Predict presence for each checklist from reports at its site in the previous 30 days."""
    return baselines.predict_from_site_history(read_examples(spark, tables, species))


def nearby_presence_baseline(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Predict presence for each test checklist from same-month training checklists within 25 km."""
    examples = read_examples(spark, tables, species)
    return baselines.predict_from_nearby_presence(with_split(examples))
