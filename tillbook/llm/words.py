"""Vectorized word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    lengths_to_offsets,
    get_segment_ids,
    hash_uint64,
    unpack_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words(NamedTuple):
    """Word spans for a batch. Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word by summing position-dependent hashes of its 8-byte chunks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        chunk_offsets = lengths_to_offsets((self.ends - self.starts + 7) >> 3)
        word_indices = get_segment_ids(chunk_offsets)
        byte_offsets = (self.starts - 8 * chunk_offsets[:-1])[word_indices] + np.arange(
            0, 8 * len(word_indices), 8
        )
        bytes_left = self.ends[word_indices] - byte_offsets
        chunks = (
            uint64_windows[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        return np.add.reduceat(
            hash_uint64(hash_uint64(chunks) + bytes_left.view(np.uint64)),
            chunk_offsets[:-1],
        )


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split a string column into words. Null text produces no words."""
    data, text_offsets = unpack_binary(texts, np.uint8)
    is_word_byte = ~is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))
