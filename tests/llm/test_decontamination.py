from __future__ import annotations

import random
import re

import pytest

from rehouse.llm.decontamination import decontaminate, mark_contamination
from rehouse.llm.queries import contamination_report
from rehouse.operators.frames import literal_frame
from tests.helpers import assert_rows_equal, run_sql
from tests.llm.corpus import (
    LOWER_CASE,
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    statement,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
    )


def brute_force_contamination(
    doc: list[str], items: list[list[str]], window: int
) -> tuple[int, list[int], int]:
    """Return the contaminated word count, the matched benchmark item IDs and the longest match length."""
    hit_positions = set()
    item_ids = set()
    longest_match = 0
    for item_id, item in enumerate(items):
        for start, item_start in (
            (start, item_start)
            for start in range(len(doc))
            for item_start in range(len(item))
        ):
            pairs = [*zip(doc[start:], item[item_start:]), (0, 1)]
            n_common = next(
                n
                for n, (doc_word, item_word) in enumerate(pairs)
                if doc_word != item_word
            )
            if n_common >= min(window, len(item)):
                hit_positions.update(range(start, start + n_common))
                item_ids = item_ids | {item_id}
                longest_match = max(longest_match, n_common)
    return len(hit_positions), sorted(item_ids), longest_match


@pytest.mark.parametrize("shard_bytes, block_bytes", [(1 << 20, 1 << 20), (400, 250)])
def test_matches_brute_force_across_shard_and_block_sizes(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(0)
    items = [rng.choices("abc", k=rng.randint(4, 16)) for _ in range(25)] + [
        ["a"] * 12,
        list("ab" * 6),
        [],
    ]
    docs = [
        rng.choices("abcd", [5, 5, 5, 1], k=rng.randrange(50)) for _ in range(120)
    ] + [["a"] * 40, *items]
    benchmark_df = literal_frame(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    marked_df = mark_contamination(
        documents(spark, list(map(" ".join, docs))),
        benchmark_df,
        6,
        shard_bytes,
        block_bytes,
    )
    for row, doc in zip(collect_sorted(marked_df), docs, strict=True):
        assert (row.n_words, row.n_hit, row.item_ids, row.longest_match) == (
            len(doc),
            *brute_force_contamination(doc, items, 6),
        )
        for start, n_words, item_id, item_start in row.matches:
            assert (
                doc[start : start + n_words]
                == items[item_id][item_start : item_start + n_words]
            )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    item = words("item", 3_000)
    items = [(1, " ".join(item))] * 2 + [
        (None, "Größe 𝔘𝔫𝔦"),
        (3, None),
        (4, "..."),
        (5, "GRÖßE"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item[:9]),
        " ".join(item[9:18]),
        f"{generate_text(0, 300_000)} {', '.join(item[5:]).upper()}",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts + texts[-1:]), "MATCHES", "n_hit", "row"
    )
    benchmark_df = with_conflicting_columns(
        literal_frame(spark, items, ITEMS_SCHEMA), "doc_id"
    )
    results = collect_sorted(mark_contamination(docs_df, benchmark_df))
    assert [row.n_words for row in results[:-1]] == [len(split(text)) for text in texts]
    contaminated = [
        (row.doc_id, row.item_ids, *map(tuple, row.matches))
        for row in results
        if row.contaminated
    ]
    assert contaminated == [
        (6, [], (0, 2, None, 0)),
        *((id_, [1], (300_000, 2_995, 1, 5)) for id_ in (10, 11)),
    ]
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df),
        docs_df.where("doc_id NOT IN (6, 10, 11)").collect(),
    )


def test_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, ["some text", None]),
            literal_frame(spark, [], ITEMS_SCHEMA),
        ).count()
        == 2
    )
    assert (
        decontaminate(
            documents(spark, []), literal_frame(spark, [(1, "text")], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_report_matches_sql(spark, sample_dir):
    columns, rows = run_sql(sample_dir, statement("contamination_report"))
    assert any(row[-1] for row in rows)
    assert_rows_equal(contamination_report(spark, sample_dir).select(columns), rows)
