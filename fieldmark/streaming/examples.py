"""Incrementally build the examples table from a stream of raw wide-format lines."""

from pyspark.sql import DataFrame

from fieldmark.frames import cached
from fieldmark.layout import DEFAULT_SPECIES, EVENT_ID
from fieldmark.operators import records
from fieldmark.operators.examples import feature_columns, with_split
from fieldmark.sources.versions import VersionedTable
from fieldmark.streaming.runner import RunningStream, start


def prepare_examples(
    lines_df: DataFrame,
    output_dir: str,
    species: int = DEFAULT_SPECIES,
    interval: str | None = None,
) -> RunningStream:
    """Append examples to ``<output_dir>/examples`` and bad records to ``<output_dir>/quarantine``.

    Each micro-batch is parsed once and committed under its batch ID, so replays are idempotent.
    """
    spark = lines_df.sparkSession
    classified_df = records.clear_valid_line_text(
        records.classify_lines(lines_df, species)
    )
    transforms = {"examples": _split_examples, "quarantine": records.broken_lines}
    tables = {
        name: VersionedTable(
            spark, f"{output_dir}/{name}", transform(classified_df).schema
        )
        for name, transform in transforms.items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for name, transform in transforms.items():
                tables[name].commit(batch_id, transform(batch_df))

    query = start(
        spark, classified_df.writeStream.foreachBatch(write_batch), output_dir, interval
    )
    return RunningStream(query, tables["examples"].read)


def _split_examples(classified: DataFrame) -> DataFrame:
    return with_split(records.filter_example_lines(classified)).select(
        *records.LINE_KEY_COLUMNS,
        EVENT_ID,
        "label",
        "subset",
        "fold",
        *feature_columns(),
    )
