"""Vectorised tokenisation of text batches into 64-bit word hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are hashed individually with xxHash.
_SHORT_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive ranges to start offsets, plus a final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of `texts`, each followed by eight spaces."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
    offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)


def fold(texts: pa.Array) -> pa.Array:
    """Lowercase, and replace non-ASCII runs other than letters, marks and numbers with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]+", " "
    )


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are part of a letter in text normalised by `fold`."""
    return (data - np.uint8(ord("a")) < 26) | (data > 0x7F)


@dataclass(frozen=True)
class HashSequences:
    """One hash sequence per text, with text i stored at `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> HashSequences:
        """Split on ASCII whitespace and hash the tokens without normalising them."""
        data, offsets = text_bytes(texts)
        starts, lengths = _find_true_runs(is_non_whitespace(data))
        return cls(hash_ranges(data, starts, lengths), np.searchsorted(starts, offsets))

    @classmethod
    def folded(cls, texts: pa.Array, stem_bytes: int = 0) -> HashSequences:
        """Hash alphanumeric tokens, ignoring case and the punctuation between them.

        If `stem_bytes` is set, each word is preceded by its stem: a hash of that many leading bytes.
        """
        data, offsets = text_bytes(fold(texts))
        starts, lengths = _find_true_runs(
            is_letter(data) | (data - np.uint8(ord("0")) < 10)
        )
        words = cls(
            hash_ranges(data, starts, lengths), np.searchsorted(starts, offsets)
        )
        if not stem_bytes:
            return words
        stems = mix64(hash_ranges(data, starts, np.minimum(lengths, stem_bytes)))
        return cls(np.column_stack([stems, words.hashes]).ravel(), 2 * words.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    def where(self, mask: np.ndarray) -> HashSequences:
        return HashSequences(self.hashes[mask], counts_to_offsets(mask)[self.offsets])

    def run_starts(self, n: int) -> np.ndarray:
        """Return the start positions of the word n-grams that do not cross a text boundary."""
        counts = np.maximum(self.counts - n + 1, 0)
        skipped = (self.offsets - counts_to_offsets(counts))[:-1]
        return np.arange(counts.sum()) + np.repeat(skipped, counts)

    def runs(self, n: int) -> HashSequences:
        """Return the word n-gram hashes of each text."""
        hashes = hash_ngrams(self.hashes, n)[self.run_starts(n)]
        return HashSequences(
            hashes, counts_to_offsets(np.maximum(self.counts - n + 1, 0))
        )

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return position pairs that chain together the duplicate hashes within each text."""
        keys = self.hashes + self.owners.astype(np.uint64) * _GOLDEN_RATIO
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        return order[duplicates], order[duplicates + 1]

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.hashes.view(np.int64))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of `n` consecutive `hashes`."""
    count = max(len(hashes) - n + 1, 0)
    combined = np.full(count, n, np.uint64)
    for shift in range(n):
        combined *= _GOLDEN_RATIO
        combined += hashes[shift : shift + count]
    return mix64(combined)


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values. The last value must be false."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    return edges[::2].copy(), edges[1::2] - edges[::2]


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges of a `text_bytes` buffer, reading eight bytes of every range per pass."""
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * _GOLDEN_RATIO
    pending = np.arange(len(starts))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset] & _LOW_BYTES[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
