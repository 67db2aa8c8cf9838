"""Test operators that traverse row dependency chains, using small limits so chains span many tasks and iterations."""

from __future__ import annotations

import itertools
import random

import pytest

from rehouse.operators.clusters import connected_components
from rehouse.operators.constraints import Field
from rehouse.operators.foreign_keys import cascade_rejections
from rehouse.operators.frames import literal_frame
from rehouse.operators.unique_insertion import with_insertion_outcomes
from tests import brute_force
from tests.helpers import NO_COALESCING, assert_rows_equal, settings

UNIQUE_FIELDS = [Field(name, "BIGINT", unique=True) for name in "abc"]


@pytest.mark.parametrize("edges_per_chunk", [1, 10**6])
def test_connected_components_with_long_path_hub_and_random_edges(
    spark, edges_per_chunk
):
    rng = random.Random(4)
    pairs = [
        *itertools.pairwise(rng.sample(range(400), 400)),
        *((node, 999) for node in range(800, 999)),
    ]
    pairs += [tuple(rng.sample(range(400, 800), 2)) for _ in range(250)]
    edges = literal_frame(
        spark,
        [sorted(pair, reverse=True) for pair in pairs],
        "node bigint, lower bigint",
    )
    expected = [
        (node, root)
        for node, root in brute_force.find_connected_components(
            range(1000), pairs
        ).items()
        if node != root
    ]
    with settings(spark, NO_COALESCING):
        assert_rows_equal(connected_components(edges, edges_per_chunk), expected)


def test_rejections_cascade_through_long_chains_and_terminate_on_cycles(spark):
    chain = [
        (0, None, "gone"),
        *((row_id, row_id - 1, None) for row_id in range(1, 700)),
    ]
    valid_chain = [(1000, None, None), (1001, 1000, None)]
    cycles = [
        (2000, 2000, None),
        (2001, 2002, None),
        (2002, 2003, None),
        (2003, 2001, None),
        (2004, 2001, None),
    ]
    rejected_cycle = [(3000, 3001, "bad"), (3001, 3000, None)]
    df = literal_frame(
        spark,
        chain + valid_chain + cycles + rejected_cycle,
        "id bigint, parent bigint, cause string",
    )
    assert_rows_equal(
        cascade_rejections(df, "id", "parent").select("id", "root", "depth", "cause"),
        [
            *((row_id, 0, row_id, "gone") for row_id in range(700)),
            (3000, 3000, 0, "bad"),
            (3001, 3000, 1, "bad"),
        ],
    )


def one_chain(turn: int, draw: random.Random) -> tuple:
    return turn // 2, (turn + 1) // 2, None


def interleaved_chains(turn: int, draw: random.Random) -> tuple:
    step, chain = divmod(turn, 6)
    return chain * 1000 + step // 2, chain * 1000 + (step + 1) // 2, None


def clashes_with_a_placeholder(turn: int, draw: random.Random) -> tuple:
    return (
        draw.randrange(150),
        draw.randrange(150),
        draw.choice([0, None, draw.randrange(150)]),
    )


@pytest.mark.parametrize(
    "values", [one_chain, interleaved_chains, clashes_with_a_placeholder]
)
def test_block_insertion_matches_sequential_insertion(spark, values):
    rng = random.Random(5)
    input_rows = {position: values(position, rng) for position in range(240)}
    schema = "turn bigint, a bigint, b bigint, c bigint"
    df = literal_frame(
        spark, [(position, *row) for position, row in input_rows.items()], schema
    )
    outcomes = with_insertion_outcomes(df, "turn", UNIQUE_FIELDS, rows_per_block=50)
    assert_rows_equal(
        outcomes.select("turn", "blocked_by"),
        brute_force.find_insert_conflicts(input_rows).items(),
    )
