"""Table-level queries for each operator, taking a SparkSession and a table directory.

The results are summary reports: spans and token ids are represented by their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    isnotnull,
    lit,
    md5,
    sha2,
    transform,
    xxhash64,
)

from fieldmark.llm import mixing
from fieldmark.llm.embedding_dedup import find_near_duplicate_vectors
from fieldmark.llm.language import LanguageDictionaries
from fieldmark.llm.lookups import with_join_hint
from fieldmark.llm.main_text import TokenWeights, label_by_markup
from fieldmark.llm.packing import pack_pieces
from fieldmark.llm.personal_data import PII_TYPES, find_personal_data
from fieldmark.llm.sampling import in_fold
from fieldmark.llm.sharding import assign_shards, record_bytes
from fieldmark.llm.simhash import cluster_near_duplicates
from fieldmark.llm.tables import read_corpus_table
from fieldmark.llm.tokens import tokenize_into_pieces, tokenizer_path
from fieldmark.llm.top_k import top_k_by_inner_product
from fieldmark.llm.toxicity import ToxicityModel
from fieldmark.llm.vectors import quantize
from fieldmark.sources.scratch import materialize

MIN_COSINE = 0.95
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
QUERY_STRIDE = 100
NEIGHBORS = 10
VECTOR_SCALE = 1024
SHARDS = 40
SEQUENCE_TOKENS = 1024
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """List each document's PII spans: seed matches and spans discovered from their contexts."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_seed_spans(kind: str) -> Column:
        return F.size(F.filter(seed_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    seed_spans = F.filter("spans", lambda span: ~span["discovered"])
    return find_personal_data(read_corpus_table(spark, tables, "documents")).select(
        "doc_id",
        *(count_seed_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        sha2(serialize_spans(seed_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (F.size("spans") - F.size(seed_spans)).cast("long").alias("n_discovered"),
    )


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and keep one per cluster."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, tables, "embeddings"), MIN_COSINE
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a fifth of them.

    Only toxic labels select training examples; the others are used to estimate the class prior.
    Duplicate texts count once and are toxic if any of their labels is toxic.
    """
    docs = read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    held_out = in_fold(col("doc_id"), 0, 5)
    labels = read_corpus_table(spark, tables, "labels").filter(
        isnotnull("doc_id") & ~held_out
    )
    is_toxic = col("toxic") == 1
    doc_labels = materialize(
        labels.select("doc_id", is_toxic.cast("int").alias("toxic")).distinct()
    )
    hashes = docs.select("doc_id", xxhash64(coalesce("text", lit(""))).alias("hash"))
    by_text = hashes.join(with_join_hint(doc_labels), "doc_id").groupBy("hash")
    prior = (
        by_text.agg(F.max("toxic").alias("toxic")).agg(avg("toxic")).first()[0] or 0.0
    )
    positives = docs.join(
        with_join_hint(labels.filter(is_toxic).select("doc_id")), "doc_id", "left_semi"
    )
    scored = ToxicityModel.fit(positives, docs, prior).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, training on two thirds, and flag low-margin predictions."""
    docs = read_corpus_table(spark, tables, "documents")
    held_out = in_fold(col("doc_id"), 1, 3)
    predictions = LanguageDictionaries.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def simhash_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    docs = read_corpus_table(spark, tables, "documents")
    clusters = cluster_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Report the words sampled from each document when mixing sources at their target weights."""
    docs = read_corpus_table(spark, tables, "documents")
    size = mixing.word_count(col("text"))
    key = document_key()
    doc_sizes = docs.select("doc_id", "source", size.alias("size"), key.alias("key"))
    sampled = sample_mixture(materialize(doc_sizes), col("size"), col("key"))
    sampled_words = col("size") * col("copies")
    return sampled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top 10 neighbors by quantized inner product for each id divisible by 100."""
    vectors = read_corpus_table(spark, tables, "embeddings").select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("embedding")
    )
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return top_k_by_inner_product(queries, vectors, NEIGHBORS)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup labels it."""
    pages = read_corpus_table(spark, tables, "pages")
    extracted = TokenWeights.fit(label_by_markup(pages)).extract(pages)
    length = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", length.alias("n_chars"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Split the documents into 40 shards of nearly equal byte size.

    Documents are sorted by text hash, so duplicates are adjacent and are separated only at shard
    boundaries. Null text is treated as empty.
    """
    text = coalesce("text", lit(""))
    records = read_corpus_table(spark, tables, "documents").select(
        "doc_id",
        record_bytes(text).alias("size"),
        crc32(text).alias("text_crc32"),
        md5(text).alias("text_hash"),
    )
    return assign_shards(records, SHARDS, col("size"), ["text_hash", "doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all document pieces into training sequences of at most 1,024 tokens."""
    return pack_documents(read_corpus_table(spark, tables, "documents"))


def document_key() -> Column:
    """Hash the id and text together, to distinguish documents with duplicate or null ids."""
    return xxhash64("doc_id", "text")


def sample_mixture(docs: DataFrame, size: Column, key: Column) -> DataFrame:
    """Add each document's ``copies`` in a mixture of the same total size, at default weights."""
    weighted = mixing.with_cyclic_weights(
        mixing.source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.sample_copy_counts(
        docs, mixing.compute_sampling_rates(weighted, max_rate=MAX_REPEATS), key
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack with the defaults, returning each piece's position and token checksum."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
