"""Batch-encode texts to token ids with the tokenizers library, encoding each distinct word once."""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from alertloom.llm.words import hash_ranges, counts_to_offsets, text_bytes

# Size limit of the per-worker token id cache; holds about a million words.
_CACHE_BYTES = 48 << 20
# Latin, Greek and Cyrillic code points, whose normalisation is context-independent.
_SIMPLE_SCRIPTS = range(0x530)


@dataclass(frozen=True)
class Encoder:
    """Tokenizer wrapper with an optional per-word fast path.

    When the letter normalisation table `spelling` is set, texts are encoded word by word and the
    results are cached in `known`.
    """

    tokenizer: Tokenizer
    spelling: dict[int, str] | None = None
    known: dict | None = None

    @classmethod
    def load(cls, tokenizer_file: str, by_word: bool = False) -> Encoder:
        """Load a `tokenizers` file. Executors do not need access to the file.

        `by_word` is many times faster. It produces the same ids if the tokenizer is
        case-insensitive, drops whitespace and treats each run of letters as one pre-token, as
        tokenizers with end-of-word markers do.
        """
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not by_word:
            return cls(tokenizer)
        if tokenizer.encode("Two\n words.").ids != tokenizer.encode("two words .").ids:
            raise ValueError(
                f"{tokenizer_file} heeds case or white space and cannot work by word"
            )
        translation_table = {}
        for letter in filter(str.isalpha, map(chr, _SIMPLE_SCRIPTS)):
            normalized = tokenizer.normalizer.normalize_str(letter)
            if (
                len(pre_tokens := tokenizer.pre_tokenizer.pre_tokenize_str(normalized))
                == 1
            ):
                translation_table[ord(letter)] = pre_tokens[0][0]
        return cls(tokenizer, translation_table, _empty_cache())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets delimiting each text."""
        if self.spelling is None:
            packed = pa.array(
                map(self._encode_text, texts.to_pylist()), pa.large_binary()
            )
            counts = np.ones(len(texts), np.int64)
        else:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.flatten().dictionary_encode()
            packed = self._encode_words(words.dictionary).take(words.indices)
            counts = word_lists.value_lengths().to_numpy()
        offsets = counts_to_offsets(pc.binary_length(packed).to_numpy()) // 4
        return (
            np.frombuffer(packed.buffers()[2], np.int32, offsets[-1]),
            offsets[counts_to_offsets(counts)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as bytes.

        Most words are simple-script letters plus optional trailing punctuation, and take the fast
        path.
        """
        prefix = pc.ascii_rtrim(words, string.punctuation)
        suffix = pc.utf8_ltrim(words, "".join(map(chr, self.spelling)))
        is_simple = pc.equal(
            pc.add(*map(pc.binary_length, (prefix, suffix))), pc.binary_length(words)
        )
        return pc.binary_join_element_wise(
            _encode_with_cache(
                self.known,
                pc.if_else(is_simple, pc.ascii_lower(prefix), ""),
                self._encode_letters,
            ),
            _encode_with_cache(
                self.known, pc.if_else(is_simple, suffix, words), self._encode_text
            ),
            pa.scalar(b"", pa.large_binary()),
        )

    def _encode_letters(self, letters: str) -> bytes:
        """Apply BPE merges directly; the normalizer and pre-tokenizer cost three times as much."""
        tokens = self.tokenizer.model.tokenize(letters.translate(self.spelling))
        return array("i", [token.id for token in tokens]).tobytes()

    def _encode_text(self, text: str) -> bytes:
        return array(
            "i", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _encode_with_cache(
    cache: dict, strings: pa.Array, encode: Callable[[str], bytes]
) -> pa.Array:
    """Return the token ids of each string, calling `encode` once per distinct cache miss.

    `cache` holds `entries` (word, ids), their sorted `hashes`, and `rows` mapping each hash to its
    entry. Unlike a dict, these arrays avoid allocating a Python object per word.
    """
    distinct = strings.dictionary_encode()
    data, offsets = text_bytes(distinct.dictionary)
    hashes = hash_ranges(
        data, offsets[:-1], pc.binary_length(distinct.dictionary).to_numpy()
    )
    order = np.argsort(hashes)
    words = distinct.dictionary.take(order).cast(pa.string())
    hashes = hashes[order]
    positions = np.searchsorted(cache["hashes"], hashes)
    cached_words, cached_ids = cache["entries"].take(cache["rows"][positions]).columns

    is_miss = pc.not_equal(cached_words, words)
    new_ids = pa.array(
        list(map(encode, words.filter(is_miss).to_pylist())), pa.large_binary()
    )
    miss_indices = pc.indices_nonzero(is_miss).to_numpy()
    new_entries = pa.record_batch({"word": words.take(miss_indices), "ids": new_ids})
    if cache["entries"].nbytes + new_entries.nbytes <= _CACHE_BYTES:
        rows = len(cache["rows"]) + np.arange(len(miss_indices))
        cache["rows"] = np.insert(cache["rows"], positions[miss_indices], rows)
        cache["hashes"] = np.insert(
            cache["hashes"], positions[miss_indices], hashes[miss_indices]
        )
        cache["entries"] = pa.concat_batches([cache["entries"], new_entries])
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return pc.replace_with_mask(cached_ids, is_miss, new_ids).take(
        ranks[distinct.indices.to_numpy()]
    )


def _empty_cache() -> dict:
    """Create a cache with a sentinel entry that keeps every binary search in bounds.

    The sentinel matches no word and has the maximum hash value.
    """
    return {
        "entries": pa.record_batch(
            {"word": [" "], "ids": pa.array([b""], pa.large_binary())}
        ),
        "hashes": np.array([2**64 - 1], np.uint64),
        "rows": np.zeros(1, np.int32),
    }
