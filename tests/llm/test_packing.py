"""Tests for tokenizer parity, packing plan efficiency and sequence packing round trips."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldmark.frames import create_local_df
from fieldmark.llm.length_patterns import (
    best_fit_decreasing,
    fit_repeats,
    enumerate_full_patterns,
    plan_patterns,
)
from fieldmark.llm.packing import assemble_sequences, pack_pieces
from fieldmark.llm.queries import TOKENIZER, packed_sequences
from fieldmark.llm.tokens import Encoder, tokenize_into_pieces, tokenizer_path
from tests.llm.corpus import generate_text, read_rows, write_table


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = tokenizer_path(name)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = Encoder.read(path)
    chars = [*map(chr, range(0x3100)), "😀", "𠀀"]
    texts = [
        "",
        " ",
        "it's a <|endoftext|> b",
        "x" * 5000,
        " " * 5000 + "y",
        "a \n\n b\r\n\t",
    ]
    texts += [
        " ".join(f"a{char}'s \n\n{char}7" for char in chars[i::50]) for i in range(50)
    ]
    for text in texts:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_fit_repeats_finds_nonnegative_least_squares_optimum():
    histogram = np.r_[0, np.random.default_rng(1).integers(0, 10**6, 64)].astype(float)
    patterns = enumerate_full_patterns(np.arange(1, 65), 64)
    matrix = np.array(
        [np.bincount(pattern, minlength=65)[1:] for pattern in patterns]
    ).T
    selected, repeats = fit_repeats(patterns, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix[:, selected] @ repeats)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.5
        and np.abs(neg_gradient[selected]).max() < 1e-3
    )


@pytest.mark.parametrize("pieces", [0, 1, 300, 10**5, 10**11])
@pytest.mark.parametrize("typical_length", [20, 80])
def test_plan_covers_all_pieces_with_low_padding(pieces, typical_length):
    lengths = np.arange(257)
    weights = lengths * np.exp(-2 * lengths / typical_length)
    histogram = np.random.default_rng(2).multinomial(pieces, weights / weights.sum())
    plan = plan_patterns(histogram)
    planned_counts = np.zeros(257, np.int64)
    for pattern, repeats in plan.items():
        assert sum(pattern) <= 256 and repeats > 0
        np.add.at(planned_counts, list(pattern), repeats)
    assert (planned_counts == histogram).all()
    assert plan.total() <= 1.01 * best_fit_decreasing(histogram).total() + 1
    assert plan.total() <= 1.01 * (lengths @ histogram) / 256 + 2


def test_packs_every_piece_once_without_overlap(spark, small_tables, tmp_path, ids_of):
    docs = [
        (row["doc_id"], row["text"]) for row in read_rows(small_tables, "documents")
    ]
    docs += [
        (-1, None),
        (-2, ""),
        (-3, " a" * 1023),
        (-4, " a" * 1024),
        (-5, generate_text(1, 50_000)),
    ]
    docs += [(None, "no id"), docs[0], docs[0]]
    tables_dir = write_table(tmp_path, "documents", docs, ("piece", "length", "offset"))
    expected = Counter()
    for doc_id, text in docs:
        token_ids = np.array(ids_of(text), "<u4")
        starts = sorted({0, *range(len(token_ids) - 1024, 0, -1024)})
        for piece, (start, chunk) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            expected[doc_id, piece, start, len(chunk), zlib.crc32(chunk.tobytes())] += 1

    rows = (
        packed_sequences(spark, tables_dir).orderBy("sequence_id", "offset").collect()
    )
    assert Counter(row[:5] for row in rows) == expected
    seq_lengths = Counter()
    for row in rows:
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= 1024 and list(seq_lengths) == list(
        range(len(seq_lengths))
    )
    assert seq_lengths.total() / (1024 * len(seq_lengths)) >= 0.98


@pytest.mark.parametrize("capacity", [50, 2049])
def test_document_tokens_round_trip_through_assembled_sequences(
    spark, ids_of, capacity
):
    texts = {n: generate_text(n, 1 + n * n) for n in range(40)}
    docs = create_local_df(spark, texts.items(), "doc_id long, text string")
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path(TOKENIZER), capacity, 2), capacity
    )
    pieces = []
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) <= capacity
        for offset, doc_id, piece, length in sequence.pieces:
            pieces.append((doc_id, piece, token_ids[offset : offset + length]))
    restored = {doc_id: [] for doc_id in texts}
    for doc_id, _, token_ids in sorted(pieces):
        restored[doc_id] += token_ids
    assert restored == {doc_id: ids_of(text) for doc_id, text in texts.items()}
