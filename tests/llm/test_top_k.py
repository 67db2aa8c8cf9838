from __future__ import annotations

import random

from pyspark.sql import functions as F

from rehouse.llm import top_k
from rehouse.llm.queries import embedding_neighbours
from rehouse.llm.top_k import quantize, top_inner_products
from rehouse.operators.frames import literal_frame
from tests.helpers import assert_rows_equal, run_sql
from tests.llm.corpus import statement, with_conflicting_columns

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def filter_valid_rows(rows: list[tuple]) -> list[tuple]:
        return [row for row in rows if None not in row and None not in row[1]]

    scores: dict[int, dict[int, int]] = {}
    for query_id, query in filter_valid_rows(queries):
        for vec_id, vector in filter_valid_rows(candidates):
            if vec_id != query_id:
                score = min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1)
                best_scores = scores.setdefault(query_id, {})
                best_scores[vec_id] = max(score, best_scores.get(vec_id, -(2**63)))
    return [
        (query_id, rank, *neighbour)
        for query_id, best_scores in scores.items()
        for rank, neighbour in enumerate(
            sorted(best_scores.items(), key=lambda item: (-item[1], item[0]))[:k], 1
        )
    ]


def test_pruning_with_small_tiles_and_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "PAIRS_PER_TILE", 1)
    rng = random.Random(0)
    base_vectors = [
        [rng.randint(-3, 3)] * 19 + [rng.randint(-3, 3)] * 18 for _ in range(600)
    ]
    rows = [
        (n, [value + rng.randint(-1, 1) for value in vector])
        for n, vector in enumerate(base_vectors)
    ]
    rows += [(n, rows[0][1]) for n in range(900, 600, -1)]
    queries, candidates = (
        literal_frame(spark, subset, SCHEMA).coalesce(2)
        for subset in (rows[::30], rows)
    )
    assert_rows_equal(
        top_inner_products(queries, candidates, 5, block_bytes=6000),
        brute_force_top_k(rows[::30], rows, 5),
    )


def test_handles_edge_case_and_duplicate_rows(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (2, [0, 9, 9]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [7, 7]),
    ]
    rows += [(6, [2**62, -(2**62)]), (7, [-5, 1]), (8, [0, 0]), (-9, [1] * 5000)]
    vectors = with_conflicting_columns(
        literal_frame(spark, rows, SCHEMA), "score", "rank", "query_id"
    )
    for k in (2, 10):
        assert_rows_equal(
            top_inner_products(vectors, vectors, k), brute_force_top_k(rows, rows, k)
        )


def test_empty_tables(spark):
    empty_df = literal_frame(spark, [], SCHEMA)
    single_row_df = literal_frame(spark, [(1, [1])], SCHEMA)
    assert [
        top_inner_products(*inputs).count()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]


def test_quantization_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.0001, 0.0],
        [],
        [3e38],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    quantized_df = literal_frame(spark, zip(vectors), "embedding array<float>").select(
        quantize(F.col("embedding"), 1024)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1, 0],
        [],
        [2**63 - 1],
        None,
        None,
        None,
        None,
    ]


def test_neighbours_match_sql(spark, sample_dir):
    columns, rows = run_sql(sample_dir, statement("embedding_neighbours"))
    assert_rows_equal(embedding_neighbours(spark, sample_dir).select(columns), rows)
