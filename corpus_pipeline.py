"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. All but
the last return the columns of ``documents``. Every stage processes full texts of any length,
ignores extra columns regardless of their names, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from fieldmark.llm.language import LanguageDictionaries
from fieldmark.llm.mixing import explode_copies, word_count
from fieldmark.llm.personal_data import find_personal_data, redact_text
from fieldmark.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    document_key,
    sample_mixture,
    pack_documents,
)
from fieldmark.llm.simhash import drop_near_duplicates
from fieldmark.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from fieldmark.session import get_session
from fieldmark.sources.folders import publish_table, list_published_entries
from fieldmark.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents that cannot be classified.

    The model is fitted on rows that have a language label. Tied predictions, null texts and texts
    without letters are rejected. Duplicate rows and null ids are preserved.
    """
    predictions_df = LanguageDictionaries.fit(docs).identify(docs)
    accepted_df = predictions_df.filter(~col("rejected"))
    return accepted_df.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates.

    Null ids sort last, and identical rows are reduced to one. Null and empty texts form one group.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``.

    All rows are preserved, including duplicates. Null and empty texts are unchanged.
    """
    return (
        find_personal_data(docs)
        .withColumn("text", redact_text(col("text"), col("spans")))
        .withColumn("n_chars", length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original id.

    Null is treated as its own source, and a null text has zero words. Sampling is keyed on id and
    text, so duplicate rows get the same number of copies, while different texts with a shared or
    null id are sampled independently.
    """
    sampled_df = sample_mixture(docs, word_count(col("text")), document_key())
    return explode_copies(sampled_df).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the sampled documents into training sequences.

    Each copy is packed separately, even if its id is null. Null or empty text counts as one token.
    """
    return pack_documents(docs)


STAGES = [
    ("identify_languages", identify_languages),
    ("remove_near_duplicates", remove_near_duplicates),
    ("redact_personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage.

    Without ``output``, these tables are temporary and last until the application ends. Otherwise,
    each is published to ``<output>/<stage>`` once complete, and an interrupted run resumes after
    the last published stage. An output directory must therefore not be reused for another input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    pending_stages = STAGES
    published_stages = list_published_entries(spark, output) if output else []
    for stage_no, (name, _) in enumerate(STAGES, 1):
        if name in published_stages:
            docs = spark.read.parquet(f"{output}/{name}")
            pending_stages = STAGES[stage_no:]
    for name, stage in pending_stages:
        result_df = stage(spark, docs, sf_dir)
        docs = (
            publish_table(result_df, f"{output}/{name}")
            if output
            else materialize(result_df)
        )
    return docs


def main() -> None:
    """Run or resume the pipeline from the command line and print token and sequence counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder that gets one table per stage")
    args = parser.parse_args()
    packed_df = run(get_session("corpus-pipeline"), args.tables, args.output)
    num_tokens, num_sequences = packed_df.agg(
        F.sum("length"), F.max("sequence_id") + 1
    ).first()
    print(f"{num_tokens or 0:,} tokens in {num_sequences or 0:,} sequences")


if __name__ == "__main__":
    main()
