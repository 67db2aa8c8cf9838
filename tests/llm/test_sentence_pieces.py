from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rehouse.llm import merge_path
from rehouse.llm.merge_path import MergePath
from rehouse.llm.queries import piece_round_trip
from rehouse.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from rehouse.llm.viterbi import MinCostPath
from rehouse.operators.frames import literal_frame
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def segment_viterbi(text: str, costs: dict[str, int], unknown_cost: int) -> list[str]:
    """Return the minimum-cost segmentation, computed with the full lattice in memory."""
    best = [(0, [])]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(end - 9, 0), end)
            if text[start:end] in costs or start == end - 1
        ]
        total_cost, start = min(
            (best[start][0] + costs.get(text[start:end], unknown_cost), start)
            for start in starts
        )
        best.append((total_cost, [*best[start][1], text[start:end]]))
    return best[-1][1]


def segment_bpe(text: str, ranks: dict[str, int]) -> list[str]:
    """Segment the full text by repeatedly merging the adjacent pair with the lowest rank."""
    symbols = list(text)
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(6))
def test_streaming_viterbi_matches_full_lattice_including_ties(seed):
    rng = random.Random(seed)
    costs = {
        "".join(rng.choices("abé", k=rng.randint(1, 5))): rng.randint(1, 4)
        for _ in range(25)
    }
    pieces = ["?", *costs]
    small_model = PieceModel(
        [piece.encode() for piece in pieces],
        dict(enumerate(costs.values(), 1)),
        {},
        0,
        prefix="",
    )
    texts = [
        "".join(rng.choices("abé漢", [9, 9, 9, 0.2], k=rng.randrange(150)))
        for _ in range(80)
    ] + ["a" * 301]
    segmentations = [
        segment_viterbi(text, costs, max(costs.values()) + 10) for text in texts
    ]
    expected_ids = [
        [pieces.index(piece) if piece in costs else 0 for piece in segmentation]
        for segmentation in segmentations
    ]
    assert small_model.encode(pa.array(texts))[0].to_pylist() == expected_ids


@pytest.mark.parametrize("seed", range(12))
def test_streaming_bpe_matches_reference_with_tied_unordered_and_unreachable_pieces(
    seed, monkeypatch
):
    monkeypatch.setattr(merge_path, "MAX_REMEMBERED", 50)
    rng = random.Random(seed)
    ranks = {
        "".join(rng.choices("abé", k=rng.randint(2, 5))): rng.randint(1, 2 + seed)
        for _ in range(60)
    }
    ranks |= dict.fromkeys("abé", 99)
    pieces = ["?", *ranks]
    piece_bytes = [piece.encode() for piece in pieces]
    ranks_by_id = dict(enumerate(ranks.values(), 1))
    small_model = PieceModel(
        piece_bytes, ranks_by_id, {}, 0, prefix="", search=MergePath
    )
    texts = [
        "".join(rng.choices("abé漢", [9, 9, 9, 0.2], k=rng.randrange(100)))
        for _ in range(40)
    ] + ["a" * 301]
    expected_ids = [
        [
            pieces.index(piece) if piece in ranks else 0
            for piece in segment_bpe(text, ranks)
        ]
        for text in texts
    ]
    assert small_model.encode(pa.array(texts))[0].to_pylist() == expected_ids
    assert len(small_model.segmenter.transitions.remembered) == 50


def test_bpe_token_ids_match_sentencepiece(model, model_file):
    processor = SentencePieceProcessor(model_file=str(model_file))
    rng = random.Random(0)
    pieces = [model.spellings[id_].decode() for id_ in model.piece_ids[:-1]]
    texts = [
        *pieces,
        *("".join(rng.choices(pieces, k=6)) for _ in range(2_000)),
        "  Größe   😀 漢字\n",
        "",
    ]
    texts += [f"a{character * n}b" for character in " =-*." for n in range(70)]
    assert model.encode(pa.array(texts))[0].to_pylist() == processor.encode(texts)


@pytest.mark.parametrize(
    "search",
    [
        MinCostPath(["a", "b", "c", "ab", "bc", "ca"], [3, 3, 3, 1, 5, 5], 99),
        MergePath({"ab": 1, "bc": 2, "ca": 3, "a": 4, "b": 5, "c": 6}),
    ],
)
def test_stream_emits_pieces_before_input_is_exhausted(search):
    characters = iter("abc" * 1000)
    steps = (np.array([ord(character)]) for character in characters)
    next(search.stream(steps, 1))
    assert len(list(characters)) > 2990


def test_unigram_token_ids_match_sentencepiece(model_file, tmp_path):
    proto = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(0)
    proto.trainer_spec.model_type, proto.normalizer_spec.remove_extra_whitespaces = (
        TrainerSpec.UNIGRAM,
        True,
    )
    for piece in proto.pieces:
        piece.score = -rng.randint(2 << 14, 12 << 14) / (1 << 14)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = [generate_text(n, 8) for n in range(200)] + ["  Größe   😀 漢字\n", ""]
    (ids,) = load_piece_model(str(tmp_path / "unigram.model")).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    ).encode(texts)


def test_edge_case_long_and_duplicate_texts_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "=" * 5_000,
        generate_text("long", 200_000),
        "x",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "TOKEN_IDS", "decoded", "ids"
    )
    actual = collect_sorted(decode_pieces(encode_pieces(docs, model), model))
    assert [row.decoded for row in actual] == texts
    assert [row.token_ids for row in actual[:2]] == [None, []] and actual[5][
        1:
    ] == actual[-1][1:]
    assert min(id_ for row in actual[1:] for id_ in row.token_ids) > 2


def test_special_and_invalid_ids_and_empty_tables(spark, model):
    ids_df = literal_frame(
        spark,
        [([1, 22557, 2],), ([None, -1, 32_000],), ([258],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode_pieces(ids_df, model).collect()] == [
        "Hello",
        "⁇  ⁇  ⁇ ",
        "\ufffd",
    ]
    assert encode_pieces(documents(spark, []), model).count() == 0


def test_corpus_token_ids_match_sentencepiece(spark, sample_dir, model_file):
    texts = [doc["text"] for doc in read_table_rows(sample_dir, "documents")]
    actual = collect_sorted(piece_round_trip(spark, sample_dir))
    processor = SentencePieceProcessor(model_file=str(model_file))
    assert processor.decode([row.token_ids for row in actual]) == texts
    assert all(row.round_trip for row in actual)
    assert [(row.token_ids, row.n_tokens) for row in actual] == [
        (ids, len(ids)) for ids in processor.encode(texts)
    ]
