"""Dictionary-encoded word arrays for batches of texts, so that Python processes each distinct word only once."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

# Two alternative sets of word separators. Non-ASCII characters are never separators.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# 2**64 divided by the golden ratio (Fibonacci hashing). Multiplying by it spreads values evenly over the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separators: bytes, fold_case: bool = True) -> bytes:
    """Build a `bytes.translate` table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. Text i is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes, fold_case: bool = True
    ) -> "Words":
        data, offsets = text_bytes(texts)
        data = np.frombuffer(
            data.tobytes().translate(build_translation_table(separators, fold_case))
            + b" ",
            np.uint8,
        )
        in_word = data != ord(" ")
        is_start = ~np.roll(in_word, 1)
        is_start[offsets] = True
        is_start &= in_word
        return cls.cut(
            data[in_word],
            np.flatnonzero(is_start[in_word]),
            np.flatnonzero(is_start).searchsorted(offsets),
        )

    @classmethod
    def cut(cls, data: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> "Words":
        """Split `data` into words at the byte offsets in `starts` and dictionary-encode them."""
        offsets = pa.py_buffer(np.append(starts, len(data)))
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), offsets, pa.py_buffer(data)
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def echoes(self) -> np.ndarray:
        """A boolean mask of the words that repeat the previous word in the same text."""
        return (np.diff(self.codes, prepend=-1) == 0) & (
            np.diff(self.owners, prepend=-1) == 0
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-word `values` for each text, or 0 for texts with no words."""
        return np.bincount(self.owners, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def run_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the `length`-word n-gram starting at each word, truncated at the end of its text."""
        word_hashes = np.append(
            hash_strings(self.vocabulary)[self.codes], np.zeros(length, np.uint64)
        )
        remaining = self.bounds[1:][self.owners] - np.arange(len(self.codes))
        ngram_hashes = np.zeros(len(self.codes), np.uint64)
        for offset in range(length):
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)] * (
                remaining > offset
            )
            ngram_hashes ^= ngram_hashes >> np.uint64(32)
            ngram_hashes *= HASH_MULTIPLIER
        return ngram_hashes


def count_within_groups(group_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return, for each element of `keys`, the number of times it occurs in its group."""
    composite_keys = (
        keys.astype(np.uint64) + group_ids.astype(np.uint64) * HASH_MULTIPLIER
    )
    _, inverse, counts = np.unique(
        composite_keys, return_inverse=True, return_counts=True
    )
    return counts[inverse]
