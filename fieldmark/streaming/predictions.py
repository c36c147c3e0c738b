"""Streaming inference on checklists with the stored ensemble, and accuracy monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from fieldmark.functions.values import utc_date
from fieldmark.layout import DEFAULT_SPECIES, EVENT_ID
from fieldmark.models.stored import StoredEnsemble
from fieldmark.operators.examples import (
    build_examples,
    has_valid_features,
    species_label,
    with_features,
)
from fieldmark.sources.versions import VersionedTable
from fieldmark.streaming.runner import SMALL_STATE_CONF, RunningStream, drain, start


def predict_checklists(
    checklists_df: DataFrame,
    ensemble: StoredEnsemble,
    output_dir: str,
    species: int = DEFAULT_SPECIES,
    interval: str | None = None,
) -> RunningStream:
    """Append one prediction per delivery to ``<output_dir>/predictions``, exactly once.

    A delivery is flagged ``unexpected`` if it reports the species but no model predicted presence.
    """
    spark = checklists_df.sparkSession
    is_unexpected = col("label").eqNullSafe(1) & col("votes").eqNullSafe(0)
    predictions_df = (
        ensemble.predict(
            with_features(checklists_df.withColumn("label", species_label(species)))
        )
        .select(
            "delivery_id",
            EVENT_ID,
            *(
                when(has_valid_features(), col(name)).alias(name)
                for name in ("votes", "prediction")
            ),
            "label",
        )
        .withColumn("unexpected", is_unexpected)
    )
    path = f"{output_dir}/predictions"
    writer = predictions_df.writeStream.format("parquet").option("path", path)
    query = start(spark, writer, output_dir, interval)
    return RunningStream(
        query, lambda: spark.read.schema(predictions_df.schema).parquet(path)
    )


def monitor_accuracy(
    checklists_df: DataFrame,
    ensemble: StoredEnsemble,
    output_dir: str,
    species: int = DEFAULT_SPECIES,
    interval: str | None = None,
) -> RunningStream:
    """Track accuracy over four-week sliding windows in ``<output_dir>/periods``.

    A window starts every Monday (UTC). There is no watermark, so late data is never dropped. The
    state holds one row per calendar week.
    """
    spark = checklists_df.sparkSession
    # Windows align to the Unix epoch, a Thursday, so offset by four days to start on Monday.
    sliding_window = window("received_at", "28 days", "7 days", startTime="4 days")
    accuracy_df = (
        ensemble.predict(build_examples(checklists_df, species))
        .groupBy(sliding_window)
        .agg(
            count("*").alias("examples"),
            F.sum("label").alias("present"),
            count_if(col("label") == col("prediction")).alias("correct"),
        )
        .select(
            utc_date("window.start").alias("period_start"),
            "examples",
            "present",
            "correct",
        )
        .withColumn("accuracy", col("correct") / col("examples"))
    )
    table = VersionedTable(spark, f"{output_dir}/periods", accuracy_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            drain(batch_df)
        table.supersede(batch_id, batch_df)

    writer = accuracy_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return RunningStream(
        start(spark, writer, output_dir, interval, SMALL_STATE_CONF), table.latest
    )
