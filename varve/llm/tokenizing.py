"""Batch tokenization from a `tokenizers` file, encoding each distinct word only once."""

import functools
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from varve.llm.batches import sizes_to_offsets, flatten_lists, to_list_array
from varve.llm.words import Words, text_bytes

ID_TYPE = np.dtype("<u4")

# Once a worker's word cache reaches this size, entries not used by the current batch are evicted.
_MEMORY_BYTES = 32 << 20
_WORDS_PER_CALL = 1024

# The second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))


class WordwiseEncoder:
    """A caching encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer never merges a space with a preceding visible character, or a letter with a
    following ASCII non-letter. Texts can therefore be split at these boundaries and their words looked up in a
    cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(tokenizer)
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

        added = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._is_mark = (
            (_BYTES < 0x80)
            & ~_IS_LETTER
            & ~np.isin(_BYTES, list(b"".join(added.values())))
        )
        # A byte-level vocabulary represents each byte as one character.
        tokens = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        } | added
        self._token_bytes = np.bincount(
            list(tokens), list(map(len, tokens.values()))
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_words:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            return np.fromiter(
                chain.from_iterable(id_lists), ID_TYPE
            ), sizes_to_offsets(list(map(len, id_lists)))
        words = self._words(texts)
        encoded = self._look_up(words.vocabulary).take(words.codes)
        return flatten_lists(encoded), encoded.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    def _words(self, texts: pa.Array) -> Words:
        data, text_offsets = text_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        split_candidates = np.flatnonzero(self._is_mark[data[2:]]) + 2
        prev_byte = data[split_candidates - 1]
        second_prev_byte = data[split_candidates - 2]
        follows_visible = (prev_byte > ord(" ")) & (
            (prev_byte < 0x80) | ~np.isin(second_prev_byte, _WIDE_SPACE_BYTES)
        )
        is_start[split_candidates] = np.where(
            data[split_candidates] == ord(" "), follows_visible, _IS_LETTER[prev_byte]
        )
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start[:-1])
        return Words.cut(data, starts, starts.searchsorted(text_offsets))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the distinct `words`, encoding and caching any cache misses."""
        positions = pc.index_in(self._known["word"], words)
        cached = self._known.filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_entries = pa.table(
            [new_words, self._encode_words(new_words)], schema=self._known.schema
        )
        self._known = pa.concat_tables(
            [self._known if self._known.nbytes < _MEMORY_BYTES else cached, new_entries]
        )
        input_order = np.empty(len(words), np.int64)
        input_order[np.append(hit_indices, miss_indices)] = np.arange(len(words))
        return (
            pa.concat_tables([cached, new_entries])["ids"]
            .combine_chunks()
            .take(input_order)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, using token byte lengths to recover the word boundaries."""
        batches = (
            words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encode = functools.partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        encodings = (
            encode([batch.to_numpy(zero_copy_only=False).tolist()])[0]
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return to_list_array(
            ids,
            sizes_to_offsets(self._token_bytes[ids]).searchsorted(text_bytes(words)[1]),
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer uses the standard split regex and its tokens reproduce the input bytes exactly."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, splitter.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added
        )
    )


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordwiseEncoder:
    """Return the worker's cached encoder for a tokenizer's JSON definition, so that tasks share its word cache."""
    return WordwiseEncoder(definition)
