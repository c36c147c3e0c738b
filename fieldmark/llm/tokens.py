"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
BYTE_LEVEL_SPLIT = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

_DOCUMENTS_PER_BATCH = 500
_LONG_RUN_CHARS = 1024


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass
class Encoder:
    """Encodes text as token ids using a ``tokenizers`` file, without adding special tokens.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids six times as fast. Texts
    with added tokens, which it does not support, or very long runs, on which it is slow, fall back
    to ``tokenizers``.
    """

    definition: str
    added: list[str]
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str | Path) -> "Encoder":
        """Load an encoder from a local file, which does not need to exist on the executors."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        return cls(definition, added_tokens, _byte_level_ranks(config))

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the text, without truncation."""
        if (
            self.ranks
            and not _has_long_run(text)
            and not any(map(text.__contains__, self.added))
        ):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_tokens: int,
    eos_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces.

    Returns the key, ``piece``, ``start``, ``length`` and ``ids``, encoded as little-endian uint32.
    Only documents longer than ``max_tokens`` are split. Every piece has ``max_tokens`` tokens,
    except that the first may be shorter. Null or empty text yields one piece containing only
    ``eos_id``. Rows with duplicate or null keys are processed normally. Other columns are ignored.
    """
    # Broadcast plain values, because executors without this package cannot unpickle the class.
    encoder_state = docs.sparkSession.sparkContext.broadcast(
        vars(Encoder.read(tokenizer_file))
    )
    eos = np.array([eos_id], ID_TYPE)

    def iter_pieces(
        texts: pa.Array, encoder: Encoder
    ) -> Iterator[tuple[int, int, int, int, bytes]]:
        for row, doc_text in enumerate(texts):
            ids = np.concatenate(
                [encoder.encode(doc_text.as_py() or ""), eos], dtype=ID_TYPE
            )
            stops = range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
            for piece, stop in enumerate(stops):
                start = max(stop - max_tokens, 0)
                yield row, piece, start, stop - start, ids[start:stop].tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(**encoder_state.value)
        for batch in batches:
            for offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                keys, texts = batch[offset : offset + _DOCUMENTS_PER_BATCH].columns
                rows, piece, start, length, ids = zip(*iter_pieces(texts, encoder))
                yield pa.record_batch(
                    [
                        keys.take(list(rows)),
                        pa.array(piece, pa.int32()),
                        start,
                        length,
                        ids,
                    ],
                    [key, "piece", "start", "length", "ids"],
                )

    input_df = docs.select(col(key), col(text))
    key_type = input_df.schema[0].dataType.simpleString()
    schema = f"`{key}` {key_type}, piece int, start long, length long, ids binary"
    return input_df.mapInArrow(tokenize_partition, schema)


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE numbered in merge order, else None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = "dropout", "continuing_subword_prefix", "end_of_word_suffix"
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != list(range(256, len(model["vocab"]))):
        return None
    # The file stores printable bytes as their own characters and maps the rest to U+0100 and up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    byte_decoder = dict(enumerate(non_printable, 256))
    entries = model["vocab"].items()
    return {
        token.translate(byte_decoder).encode("latin-1"): rank for token, rank in entries
    }


def _has_long_run(text: str) -> bool:
    """Check whether any fixed-size chunk of the text is all whitespace or contains no space."""
    stops = range(_LONG_RUN_CHARS, len(text) + 1, _LONG_RUN_CHARS)
    chunks = (text[stop - _LONG_RUN_CHARS : stop] for stop in stops)
    return any(" " not in chunk or chunk.isspace() for chunk in chunks)
