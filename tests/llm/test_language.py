"""Tests for compression-based language identification: held-out accuracy and ambiguous texts."""

import zlib

from pyspark.sql.functions import col, lit

from fieldmark.frames import create_local_df
from fieldmark.llm.language import LanguageDictionaries
from fieldmark.llm.queries import document_languages
from fieldmark.llm.sampling import uniform
from tests.llm.corpus import SYLLABLES, generate_text, read_rows, write_table


def test_held_out_accuracy(spark, medium_tables):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_tables, "documents")
    }
    rows = document_languages(spark, medium_tables).filter("held_out").collect()
    assert sum(row.lang_pred == labels[row.doc_id] for row in rows) / len(rows) >= 0.98
    assert sum(row.rejected for row in rows) / len(rows) <= 0.01
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_cases_and_ignores_held_out_labels(spark, tmp_path):
    languages = list(SYLLABLES) * 20
    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(60)]
    docs = [
        (n, generate_text(n, 60, lang), "xx" if held_out[n] else lang)
        for n, lang in enumerate(languages)
    ]
    mixed_language_text = (
        f"{generate_text(1, 2_000, 'aa')} {generate_text(2, 100_000, 'bb')}"
    )
    docs += [
        (60, None, "yy"),
        (61, "", "yy"),
        (62, "12 ?! ² 😀", "yy"),
        (63, mixed_language_text),
    ]
    docs += [(None, generate_text(3, 9, "cc").upper()), docs[0]]
    tables_dir = write_table(
        tmp_path, "documents", docs, ("score", "_verdict_0", "draw")
    )

    rows = document_languages(spark, tables_dir).collect()
    expected = {
        **dict(enumerate(languages)),
        60: "und",
        61: "und",
        62: "und",
        63: "bb",
        None: "cc",
    }
    assert len(rows) == len(docs)
    assert {row.doc_id: row.lang_pred for row in rows} == expected
    assert all(
        row.rejected == (row.lang_pred == "und") == (row.score == 0) for row in rows
    )


def test_identify_with_tied_single_or_no_languages(spark):
    docs = create_local_df(spark, [(generate_text(1),)], "text string")

    def predict(dictionaries):
        return LanguageDictionaries(dictionaries).identify(docs).first()[1:]

    dictionary = generate_text(2, 2_000).encode()
    assert predict({"zz": dictionary, "aa": dictionary}) == ("aa", 0.0, True)
    assert predict({"aa": dictionary})[::2] == ("aa", False)
    assert predict({}) == ("und", 0.0, True)


def test_sampling_is_independent_of_partitioning_and_duplicates(spark):
    docs = create_local_df(
        spark, [(generate_text(n), "aa") for n in range(50)], "text string, lang string"
    )
    baseline = LanguageDictionaries.fit(docs, documents_per_language=5)
    sample = docs.filter(uniform(42, col("text")) < 5 / 50).collect()
    assert set(baseline.content["aa"].decode().split()) == {
        w for row in sample for w in row[0].split()
    }
    duplicated_df = docs.union(docs).repartition(7)
    assert baseline == LanguageDictionaries.fit(duplicated_df, documents_per_language=5)


def test_heavy_duplicates_and_numeric_rows_do_not_reduce_language_sample(spark):
    rows = [
        (generate_text(n, 60, lang), lang) for lang in ("aa", "bb") for n in range(20)
    ]
    docs = create_local_df(spark, rows, "text string, lang string")
    duplicates_df = spark.range(20_000).select(lit(rows[-1][0]), lit("bb"))
    numeric_df = spark.range(20_000).select(col("id").cast("string"), lit("bb"))
    model = LanguageDictionaries.fit(
        docs.union(duplicates_df).union(numeric_df), documents_per_language=10
    )
    assert set(model.content) == {"aa", "bb"}
    assert model == LanguageDictionaries.fit(docs, documents_per_language=10)
