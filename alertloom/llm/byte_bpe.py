"""Byte-level BPE with tiktoken and a local rank file: encode text to ids, decode ids to bytes.

There are no special tokens, so special-token strings are encoded as ordinary text. Each input row
produces one output row, regardless of its id. A null text or id list is treated as empty, and a
list containing an unknown id decodes to null.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.llm.corpus import map_texts, read_table, broadcast_model, vocabulary_file
from alertloom.llm.words import counts_to_offsets

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern that the rank files were trained with.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PART_CHARS = 1 << 15

# No match of the pattern spans, or looks ahead across, the start of whitespace or the end of a word.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@、。，])")
_PIECE = regex.compile(
    PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer. Encodings are created lazily and cached per process in `built`."""

    rank_lines: bytes = field(repr=False)
    built: dict[str, tiktoken.Encoding] = field(default_factory=dict, compare=False)

    @classmethod
    def load(cls, rank_file: str) -> ByteBpe:
        """Load a file with one base64 token and rank per line. Executors do not need the file."""
        return cls(Path(rank_file).read_bytes())

    @property
    def splitting(self) -> tiktoken.Encoding:
        """The encoding that pre-tokenizes its input with `PATTERN`."""
        return self._with_pattern(PATTERN)

    @property
    def merging(self) -> tiktoken.Encoding:
        """The encoding that treats its whole input as a single piece."""
        return self._with_pattern(r"(?s).+")

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self.built:
            lines = map(bytes.split, filter(None, self.rank_lines.splitlines()))
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            self.built[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return self.built[pattern]

    def encode(self, text: str, chunk_chars: int = PART_CHARS) -> np.ndarray:
        """Encode text of any length to token ids, in chunks of about `chunk_chars` characters."""
        ids = [np.empty(0, np.uint32)]
        for chunk in split_at_safe_boundaries(text, chunk_chars):
            if len(chunk) <= 2 * chunk_chars:
                ids.append(self.splitting.encode_to_numpy(chunk, disallowed_special=()))
                continue
            # A long chunk without a safe boundary would overflow tiktoken's regex stack.
            for piece in _PIECE.finditer(chunk):
                ids.append(
                    self.merging.encode_to_numpy(piece[0], disallowed_special=())
                )
        return np.concatenate(ids)

    def decode(self, ids: np.ndarray) -> bytes | None:
        try:
            return self.splitting.decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split `text` at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + chunk_chars)
        stop = boundary.start() if boundary else len(text)
        yield text[start:stop]
        start = stop


def to_id_arrays(id_lists: pa.Array) -> list[np.ndarray]:
    """Convert Arrow id lists to little-endian int32 arrays. Null lists become empty, null ids -1."""
    ids = id_lists.flatten().fill_null(-1).to_numpy().astype("<i4", copy=False)
    return np.split(
        ids, counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())[1:]
    )[:-1]


def encode(docs: DataFrame, bpe: ByteBpe, chunk_chars: int = PART_CHARS) -> DataFrame:
    """Tokenize each row, returning its `doc_id`, `n_tokens` and `ids`."""
    get_tokenizer = broadcast_model(docs.sparkSession, bpe)

    def encode_batch(texts: pa.Array) -> list:
        tokenizer = get_tokenizer()
        ids = [tokenizer.encode(text, chunk_chars) for text in texts.to_pylist()]
        counts = list(map(len, ids))
        flat_ids = np.concatenate(ids).view(np.int32)
        return [counts, pa.ListArray.from_arrays(counts_to_offsets(counts), flat_ids)]

    return map_texts(docs, encode_batch, "n_tokens bigint, ids array<int>")


def decode(df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, which may end in a partial UTF-8 character."""
    get_tokenizer = broadcast_model(df.sparkSession, bpe)

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            list(map(get_tokenizer().decode, to_id_arrays(id_lists))), pa.binary()
        )

    return df.withColumn("decoded", decode_batch("ids"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its ids and decoded bytes."""
    bpe = ByteBpe.load(rank_file or vocabulary_file(RANK_FILE))

    @F.arrow_udf("string")
    def hash_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in to_id_arrays(id_lists)],
            pa.string(),
        )

    return decode(encode(read_table(spark, data_dir, "documents"), bpe), bpe).select(
        "doc_id",
        "n_tokens",
        hash_ids("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
