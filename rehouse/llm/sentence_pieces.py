"""Encode text as SentencePiece token ids with a streaming Viterbi search, and decode ids back to text.

The encoder finds the minimum-cost segmentation of a text. For a unigram model, a piece's cost is its negative log
probability. For a BPE model, a piece has zero cost if BPE merging would keep it separate from the preceding piece, and
is disallowed otherwise. Both reproduce SentencePiece's segmentation.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rehouse.llm.arrays import flatten_bytes, lengths_to_offsets
from rehouse.llm.frames import with_arrow_columns, sanitize_utf8
from rehouse.llm.merge_path import MergePath
from rehouse.llm.viterbi import CODE_POINT_BITS, MinCostPath, Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NO_CHARACTER = (1 << CODE_POINT_BITS) - 1
MAX_LANES = 2048

# Costs are fixed-point integers, so sums are exact and ties break the same way at every position.
UNITS_PER_NAT = 1 << 20
UNKNOWN_PENALTY = 10 * UNITS_PER_NAT


def unigram_search(costs: Mapping[str, float]) -> Segmenter:
    """Build a maximum-likelihood segmenter from piece costs in nats."""
    scaled_costs = [round(cost * UNITS_PER_NAT) for cost in costs.values()]
    return MinCostPath(list(costs), scaled_costs, max(scaled_costs) + UNKNOWN_PENALTY)


class PieceModel:
    """A tokenizer vocabulary: the bytes of each token id, and the ``costs`` of the ids that are text pieces.

    ``search`` builds the segmenter from the pieces and their costs: nats by default, or ranks for :class:`MergePath`.
    Before segmentation, text is passed through ``normalizer`` if one is given; otherwise ``prefix`` is prepended.
    """

    def __init__(
        self,
        token_bytes: list[bytes],
        costs: Mapping[int, float],
        byte_ids: Mapping[int, int],
        unknown_id: int,
        prefix: str = " ",
        normalizer: SentencePieceProcessor | None = None,
        search: Callable[[Mapping[str, float]], Segmenter] = unigram_search,
    ):
        self.spellings = token_bytes
        self.unknown_id = unknown_id
        self.prefix = prefix
        self.normalizer = normalizer
        self.segmenter = search(
            {token_bytes[id_].decode(): cost for id_, cost in costs.items()}
        )
        self.piece_ids = np.array([*costs, -1], np.int32)
        default_ids = np.where(_is_utf8_start_byte(np.arange(256)), unknown_id, -1)
        self.fallback_ids = np.array(
            [byte_ids.get(byte, id_) for byte, id_ in enumerate(default_ids)], np.int32
        )
        self.is_gap = np.tile(_is_utf8_start_byte(np.arange(256)), 256)
        self.is_gap[
            [
                first << 8 | second
                for id_ in costs
                for first, second in pairwise(token_bytes[id_])
            ]
        ] = False

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray]:
        """Return the token ids of each text.

        Every segmentation has a boundary between two bytes that are never adjacent within a piece. Texts are split
        into words at those boundaries, and each distinct word is segmented once.
        """
        data, text_offsets = flatten_bytes(self._normalized(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.is_gap[
            np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=(1,))
        ]
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.take(np.searchsorted(splits, text_offsets))
        return (pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null()),)

    def decode(self, ids: pa.ListArray) -> tuple[list[str | None]]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.spellings)),
            flat_ids,
            self.unknown_id,
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = pa.LargeListArray.from_arrays(
            offsets, pa.array(self.spellings).take(flat_ids), mask=ids.is_null()
        )
        texts = pc.binary_join(tokens, b"").to_pylist()
        return (
            [
                (
                    None
                    if text is None
                    else text.decode(errors="replace").removeprefix(self.prefix)
                )
                for text in texts
            ],
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        filled = texts.cast(pa.string()).fill_null("")
        if self.normalizer:
            return pc.replace_substring(
                list(map(self.normalizer.normalize, filled.to_pylist())),
                SPACE_MARK,
                " ",
            )
        return pc.if_else(
            pc.equal(filled, ""),
            "",
            pc.binary_join_element_wise(self.prefix, filled, ""),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words of similar length are segmented in one vectorized batch."""
        data, byte_offsets = flatten_bytes(words)
        codes = np.frombuffer(data.decode().encode("utf-32-le"), np.int32)
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        pending = np.argsort(-lengths)
        piece_at_end = np.full(len(codes), -1, np.int32)
        while len(pending):
            n_lanes = (2 * lengths[pending[:MAX_LANES]] > lengths[pending[0]]).sum()
            starts, sizes, pending = (
                offsets[pending[:n_lanes]],
                lengths[pending[:n_lanes]],
                pending[n_lanes:],
            )
            steps = (
                np.where(i < sizes, codes.take(starts + i, mode="clip"), NO_CHARACTER)
                for i in range(sizes[0])
            )
            for lanes, ends, pieces in self.segmenter.stream(steps, n_lanes):
                in_bounds = ends <= sizes[lanes]
                piece_at_end[(starts[lanes] + ends - 1)[in_bounds]] = pieces[in_bounds]

        raw_bytes = np.frombuffer(data, np.uint8)
        is_start_byte = _is_utf8_start_byte(raw_bytes)
        pieces = piece_at_end[np.cumsum(is_start_byte, dtype=np.int32) - 1]
        known_ids = np.where(is_start_byte, self.piece_ids[pieces], -1)
        ids = np.where(
            pieces == self.segmenter.unknown, self.fallback_ids[raw_bytes], known_ids
        )
        token_positions = np.flatnonzero(ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, byte_offsets).astype(np.int32),
            ids[token_positions],
        )


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the vocabulary from a SentencePiece model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    serialized = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    special_surfaces = {
        piece_types.CONTROL: "",
        piece_types.UNKNOWN: proto.trainer_spec.unk_surface,
    }
    token_bytes, costs, byte_ids = [], {}, {}
    for token_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.BYTE:
            token_bytes.append(bytes.fromhex(entry.piece[3:-1]))
            byte_ids[ord(token_bytes[-1])] = token_id
        else:
            token_bytes.append(
                special_surfaces.get(
                    entry.type, entry.piece.replace(SPACE_MARK, " ")
                ).encode()
            )
        if entry.type in (piece_types.NORMAL, piece_types.USER_DEFINED):
            costs[token_id] = -entry.score

    norm_spec = proto.normalizer_spec
    trainer_spec = proto.trainer_spec
    search = MergePath if trainer_spec.model_type == TrainerSpec.BPE else unigram_search
    needs_normalizer = (
        norm_spec.precompiled_charsmap or norm_spec.remove_extra_whitespaces
    )
    normalizer = (
        SentencePieceProcessor(model_proto=serialized) if needs_normalizer else None
    )
    return PieceModel(
        token_bytes,
        costs,
        byte_ids,
        trainer_spec.unk_id,
        " " * norm_spec.add_dummy_prefix,
        normalizer,
        search,
    )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column: null for null text, an empty array for empty text.

    Special token names are treated as plain text, and user-defined pieces get no precedence. An out-of-vocabulary
    character or a literal ``SPACE_MARK`` falls back to byte tokens, or to the unknown id if the model has none. With
    byte fallback and no normalization, encoding is lossless. Ties between equally likely segmentations go to the longer
    last piece, and ties between merges of equal rank go to the leftmost. Duplicate rows get the same ids.
    """
    return with_arrow_columns(
        docs, sanitize_utf8("text"), model.encode, "token_ids array<int>"
    )


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Like :func:`encode_pieces`, but also add ``round_trip``: whether the ids decode to the original text.

    Encoding and decoding run in one Python pass, so the ids are transferred between Python and the JVM only once.
    """

    def encode_and_check(texts: pa.Array) -> tuple[pa.ListArray, list[bool]]:
        (ids,) = model.encode(texts)
        return ids, [
            decoded == text
            for decoded, text in zip(*model.decode(ids), texts.to_pylist())
        ]

    return with_arrow_columns(
        docs,
        sanitize_utf8("text"),
        encode_and_check,
        "token_ids array<int>, round_trip boolean",
    )


def decode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column: null for a null array, an empty string for an empty array.

    Control tokens are skipped, null and out-of-vocabulary ids are treated as the unknown token, and invalid UTF-8
    bytes become replacement characters.
    """
    return with_arrow_columns(docs, F.col("token_ids"), model.decode, "decoded string")


def _is_utf8_start_byte(utf8_bytes: np.ndarray) -> np.ndarray:
    return (utf8_bytes & 0xC0) != 0x80
