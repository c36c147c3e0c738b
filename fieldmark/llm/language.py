"""Compression-based language identification: pick the dictionary that compresses a text best.

Each language has a raw-content Zstandard dictionary of its most frequent words. A text is
compressed with each dictionary in fixed-size windows. Without windowing, a long text would mostly
compress against its own content, and the margins between languages would shrink.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    desc,
    explode_outer,
    isnotnull,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from fieldmark.frames import collect_bounded
from fieldmark.llm.lookups import join_lookup, unique_column_name
from fieldmark.llm.sampling import uniform
from fieldmark.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
WINDOW_BYTES = 1024

# Scripts without spaces produce very long "words", so dictionary entries are split into chunks.
_ENTRY_BYTES = 32
_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))

# Zstandard stores very short inputs uncompressed regardless of dictionary. Padding prevents that.
_PADDING = b" " * 64

_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageDictionaries:
    """Raw Zstandard dictionary content, keyed by language."""

    content: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        documents_per_language: int = 1_000,
        dictionary_bytes: int = 64 << 10,
        seed: int = 42,
    ) -> "LanguageDictionaries":
        """Train on a hash sample of about ``documents_per_language`` whole texts per language.

        Rows with a null language or no letters are ignored, and duplicate texts count once. Neither
        reduces the sample size: a language with at most that many distinct texts uses all of them.
        Words are ranked by document frequency. The most frequent come last, where matches are
        cheapest to encode.
        """
        rows = labelled_docs.select(col(lang).alias("lang"), col(text).alias("text"))
        rows = rows.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
        doc_counts = rows.groupBy("lang").agg(
            count_distinct(xxhash64("text")).alias("count")
        )
        with_counts = join_lookup(rows, materialize(doc_counts), lang=col("lang"))
        is_sampled = uniform(seed, col("text")) * col("count") < documents_per_language
        sample = with_counts.filter(is_sampled).drop("count")

        @arrow_udf("array<binary>")
        def extract_entries(texts: pa.Array) -> pa.Array:
            return pa.array(
                [_extract_dictionary_entries(text.as_py()) for text in texts],
                pa.list_(pa.binary()),
            )

        frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "entry")
        # Use explode_outer, or Catalyst would run a second Python worker to check for empty arrays.
        top_entries = (
            sample.distinct()
            .select("lang", explode_outer(extract_entries("text")).alias("entry"))
            .groupBy("lang", "entry")
            .count()
            .withColumn("end", F.sum(octet_length("entry") + 1).over(frequency_window))
            .filter(col("end") <= dictionary_bytes)
            .groupBy("lang")
            .agg(sort_array(collect_list(struct("end", "entry")), asc=False)["entry"])
        )
        vocabularies = collect_bounded(top_entries, MAX_LANGUAGES, "list of languages")
        return cls(
            {
                name: b" " + b" ".join(words) + b" "
                for name, words in sorted(vocabularies)
            }
        )

    def identify(
        self, docs: DataFrame, text: str = "text", min_margin: float = 0.01
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected`` to every row, without a shuffle.

        The score is the margin between compressed sizes, ``1 - smallest / second_smallest``. A text
        is rejected if it scores below ``min_margin``. Ties score 0 and go to the first language by
        name. A single language is compared with a no-dictionary baseline. Null texts and texts with
        no letters are ``und``, score 0 and are rejected, as is every text if the model is empty.

        Texts are never truncated, and duplicate rows get the same prediction. Empty input returns
        no rows. Other columns pass through, unless an output column overwrites them.
        """
        dictionaries = docs.sparkSession.sparkContext.broadcast(dict(self.content))

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = {
                name: _build_compressor(raw) for name, raw in dictionaries.value.items()
            }
            for texts in batches:
                predictions = (
                    _predict_language(text.as_py(), compressors) for text in texts
                )
                yield pa.array(
                    [
                        (
                            name or UNDETERMINED,
                            margin,
                            name is None or margin < min_margin,
                        )
                        for name, margin in predictions
                    ],
                    _PREDICTION_TYPE,
                )

        prediction_col = unique_column_name(docs, "verdict")
        return (
            docs.withColumn(prediction_col, classify(text))
            .withColumns(
                {name: col(prediction_col)[name] for name in _PREDICTION_TYPE.names}
            )
            .drop(prediction_col)
        )


def _split_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_TO_SPACES).split()


def _extract_dictionary_entries(text: str) -> list[bytes]:
    chunks = (
        word[start : start + _ENTRY_BYTES]
        for word in set(_split_words(text))
        for start in range(0, len(word), _ENTRY_BYTES)
    )
    return list(set(chunks))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Faster strategies skip dictionary matches and misclassify 2% of texts.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        search_log=3,
        hash_log=16,
        chain_log=16,
        window_log=18,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_language(
    text: str | None, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str | None, float]:
    """Return the language that compresses ``text`` best and its margin over the runner-up."""
    if not compressors or not text or not any(map(str.isalpha, text)):
        return None, 0.0
    data = b" " + b" ".join(_split_words(text))
    windows = [
        data[i : i + WINDOW_BYTES] + _PADDING for i in range(0, len(data), WINDOW_BYTES)
    ]

    def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(map(len, map(compressor.compress, windows)))

    (best_size, name), *others = sorted(
        (compressed_size(c), name) for name, c in compressors.items()
    )
    runner_up_size = (
        others[0][0] if others else compressed_size(_build_compressor(_PADDING))
    )
    return name, max(0.0, 1 - best_size / runner_up_size)
