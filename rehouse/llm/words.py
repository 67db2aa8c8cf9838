"""Vectorized word tokenization and character n-gram hashing for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rehouse.llm.arrays import GOLDEN_GAMMA, flatten_bytes, lengths_to_offsets

ALL_BYTES = bytes(range(256))
LETTER_BYTES = rb"[A-Za-z\x80-\xff]"


def split_words(texts: pa.Array, byte_pattern: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the ASCII-lowercased words in all texts, and each text's offset into that array.

    A word is a maximal run of bytes matching the regex ``byte_pattern``. Null texts have no words.
    """
    data, byte_offsets = flatten_bytes(texts)
    separators = re.sub(byte_pattern, b"", ALL_BYTES)
    in_word = np.frombuffer(
        b"\0"
        + data.translate(bytes(byte not in separators for byte in ALL_BYTES))
        + b"\0",
        bool,
    )
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word)
    buffers = [
        None,
        *map(
            pa.py_buffer,
            (
                lengths_to_offsets(ends - starts),
                data.translate(ALL_BYTES.lower(), separators),
            ),
        ),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ), np.searchsorted(starts, byte_offsets)


class Subwords(NamedTuple):
    """Word ids per text and n-gram hash buckets per distinct word, each stored as a flat array with offsets."""

    words: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray


def hash_subwords(texts: pa.Array, sizes: Sequence[int], hash_bits: int) -> Subwords:
    """Hash the character n-grams of each lowercased, space-padded word into ``2 ** hash_bits`` buckets."""
    words, text_offsets = split_words(pc.utf8_lower(texts), LETTER_BYTES)
    dict_encoded = words.dictionary_encode()
    padded = pc.binary_join_element_wise(
        " ", dict_encoded.dictionary.cast(pa.string()), " ", ""
    )
    lengths = pc.utf8_length(padded).to_numpy()
    codes = np.frombuffer(
        (flatten_bytes(padded)[0].decode() + " " * max(sizes)).encode("utf-32-le"),
        np.uint32,
    )
    n_codes = len(codes) - max(sizes)
    chars_left = np.repeat(np.cumsum(lengths), lengths) - np.arange(n_codes)

    hashes = np.zeros(n_codes, np.uint64)
    buckets = np.empty((n_codes, len(sizes)), np.int32)
    for size in range(1, max(sizes) + 1):
        hashes = (hashes ^ codes[size - 1 : size - 1 + n_codes]) * GOLDEN_GAMMA
        if size in sizes:
            buckets[:, sizes.index(size)] = hashes >> np.uint64(64 - hash_bits)
    counts = sum(np.maximum(lengths - size + 1, 0) for size in sizes)
    return Subwords(
        dict_encoded.indices.to_numpy(),
        text_offsets,
        buckets[chars_left[:, None] >= sizes],
        lengths_to_offsets(counts),
    )
