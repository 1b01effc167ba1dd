"""Batch tokenization and sentence boundary detection using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.arrays import pack_binary, unpack_binary
from tillbook.llm.words import is_whitespace

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# These limits keep each worker's word cache to about 100 MB.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 16

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_LINE_END_PATTERN = re.compile(r"[\n。！？]\Z")
_SENTENCE_END_PATTERN = re.compile(r"""[.!?…]["')\]”’]*\Z""")


def get_default_vocabulary_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class TextEncoder:
    """Wraps a tokenizer with a per-word cache. Produces the same ids as encoding with ``add_special_tokens=False``.

    A plain byte-level tokenizer never merges across the start of a word's leading whitespace, or between a letter
    and trailing punctuation, so texts can be split there. Other tokenizers receive unsplit texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._opens_word, self._closes_word = self._cutting_bytes()
        vocab_ids = [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        decoded_tokens = self._tokenizer.decode_batch(
            vocab_ids, skip_special_tokens=False
        )
        self._ends_line = np.array(
            [bool(_LINE_END_PATTERN.search(text)) for text in decoded_tokens]
        )
        self._ends_with_stop = np.array(
            [bool(_SENTENCE_END_PATTERN.search(text)) for text in decoded_tokens]
        )
        self._starts_with_space = np.array(
            [text.startswith(" ") for text in decoded_tokens]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of uint32 token ids with per-text offsets. Null text produces no tokens."""
        data, text_offsets = unpack_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_whitespace(data[:-1]) & self._opens_word[data[1:]]
        is_boundary[text_offsets - 1] = False
        punctuation_offsets = np.flatnonzero(self._closes_word[data])
        is_boundary[
            punctuation_offsets[_IS_ASCII_LETTER[data[punctuation_offsets - 1]]]
        ] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary(data, word_offsets).dictionary_encode()
        ids, token_offsets = unpack_binary(
            self._ids_of(words.dictionary).take(words.indices), np.uint32
        )
        return ids, token_offsets[np.searchsorted(word_offsets, text_offsets)]

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the offsets between tokens where a line ends or a space follows sentence-ending punctuation."""
        ends_line, ends_sentence, starts_with_space = (
            table.take(ids, mode="clip")
            for table in (
                self._ends_line,
                self._ends_with_stop,
                self._starts_with_space,
            )
        )
        return (
            np.flatnonzero(
                ends_line[:-1] | (ends_sentence[:-1] & starts_with_space[1:])
            )
            + 1
        )

    def _cutting_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the bytes that allow a split before preceding whitespace, and after a preceding letter."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        starts_word, ends_word = np.zeros((2, 256), bool)
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        consumes_whitespace = any(
            token.lstrip or token.rstrip or re.search(r"\s", token.content)
            for token in added_tokens
        )
        if (
            is_plain_byte_level
            and not consumes_whitespace
            and self._tokenizer.normalizer is None
        ):
            starts_word[0x21:] = True
            starts_word[
                [
                    *_UNICODE_SPACE_LEAD_BYTES,
                    *(token.content.encode()[0] for token in added_tokens),
                ]
            ] = False
            ends_word[
                list(
                    set(b".,;:!?").difference(
                        *(token.content.encode() for token in added_tokens)
                    )
                )
            ] = True
        return starts_word, ends_word

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, words))
        for uncached_indices in batched(
            [index for index, ids in enumerate(packed_ids) if ids is None], 256
        ):
            texts = [
                words[index].decode(errors="replace") for index in uncached_indices
            ]
            for index, encoding in zip(
                uncached_indices,
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False),
            ):
                packed_ids[index] = array("I", encoding.ids).tobytes()
                if (
                    len(words[index]) <= MAX_CACHED_WORD_LENGTH
                    and len(self._known) < MAX_CACHED_WORDS
                ):
                    self._known[words[index]] = packed_ids[index]
        return pa.array(packed_ids, pa.large_binary())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the cached encoder for a tokenizer's JSON definition, shared by all tasks on this worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
