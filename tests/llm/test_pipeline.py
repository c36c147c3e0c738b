"""Test that each pipeline stage takes effect and that every job accepts empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import concat_ws, lit, raise_error

import corpus_pipeline
from fieldmark.llm import queries
from fieldmark.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from fieldmark.sources.scratch import materialize
from tests.llm.corpus import SCHEMAS, SYLLABLES, generate_text, write_table


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    languages = enumerate(list(SYLLABLES) * 10)
    docs = [
        (n, generate_text(n, 80, language), language, "large")
        for n, language in languages
    ]
    # The email address is synthetic.
    docs += [
        (30, f"{generate_text(30)} someone@example.org", None, None),
        docs[1],
        (31, *docs[2][1:]),
    ]
    docs += [
        (32, None),
        (33, ""),
        (34, "1 + 1"),
        (None, generate_text(35, 2_000), None, "large"),
    ]
    tables = write_table(
        tmp_path, "documents", docs, ("rejected", "spans", "copies", "label")
    )

    df = read_corpus_table(spark, tables, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, tables))
        results.append(df.collect())
    identified, deduplicated, cleaned, mixed, packed = results

    assert all(tuple(result[0].asDict()) == DOCUMENT_COLUMNS for result in results[:4])
    assert Counter(row.doc_id for row in identified) == Counter([*range(32), 1, None])
    assert Counter(row.doc_id for row in deduplicated) == Counter([*range(31), None])
    changed = {row[:4] for row in cleaned} - {row[:4] for row in deduplicated}
    assert changed == {(30, f"{generate_text(30)} [EMAIL]", "aa", None)} and len(
        cleaned
    ) == len(deduplicated)
    assert all(row.n_chars == len(row.text) for row in cleaned)
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(cleaned) and copy_counts[30] == 3
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts


def test_failed_run_resumes_after_last_published_stage(spark, tmp_path, monkeypatch):
    tables = write_table(tmp_path, "documents", [(1, "text")])
    output_dir = str(tmp_path / "output")
    started_stages = []
    failing_stages = {"second"}

    def make_append_stage(name):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            suffix = (
                raise_error(lit("stopped")) if name in failing_stages else lit(name)
            )
            return docs.withColumn("text", concat_ws(" ", "text", suffix))

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*map(make_append_stage, ("first", "second", "third"))],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, tables, output_dir)
    failing_stages.clear()
    for _ in range(2):
        rows = corpus_pipeline.run(spark, tables, output_dir).collect()
        assert [row.text for row in rows] == ["text first second third"]
    assert started_stages == ["first", "second", "second", "third"]


@pytest.mark.parametrize(
    "job",
    [
        queries.personal_data_spans,
        queries.embedding_duplicates,
        queries.toxicity_scores,
        queries.document_languages,
        queries.simhash_duplicates,
        queries.source_mix,
        queries.nearest_embeddings,
        queries.page_texts,
        queries.document_shards,
        queries.packed_sequences,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    for name in SCHEMAS:
        write_table(tmp_path, name, [])
    assert job(spark, str(tmp_path)).collect() == []
