from __future__ import annotations

import random

import pyarrow as pa

from rehouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rehouse.llm.queries import near_duplicate_report
from rehouse.operators import clusters
from tests.helpers import (
    NO_COALESCING,
    assert_rows_equal,
    final_plan,
    settings,
    read_table_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_near_duplicate_clusters,
    documents,
    generate_text,
    shingles,
    with_conflicting_columns,
    words,
)


def apply_random_edits(original: list[str], seed: object, n_edits: int) -> list[str]:
    rng = random.Random(str(seed))
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = words(rng.random(), rng.randint(0, 1))
    return edited


def expected_rows(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    return [
        (id_, len(shingles(texts[id_], shingle_size)), cluster_id, id_ == cluster_id)
        for id_, cluster_id in find_near_duplicate_clusters(texts, shingle_size).items()
    ]


def test_groups_near_threshold_match_brute_force(spark, no_broadcast):
    edit_chain = [words("chain", 100)]
    for step in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    small_groups = [
        apply_random_edits(words(n % 12, 100), n, n % 5) for n in range(240)
    ]
    large_group = [
        apply_random_edits(words("crowd", 120), n, 1 + n % 5) for n in range(400)
    ]
    shared_prefix_docs = [
        words("passage", 70) + words((n, "own"), 5 + n % 30) for n in range(150)
    ]
    texts = [
        " ".join(tokens)
        for tokens in edit_chain + small_groups + large_group + shared_prefix_docs
    ] + [generate_text("copy", 30)] * 300
    random.Random(0).shuffle(texts)
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts)),
        expected_rows(dict(enumerate(texts)), 5),
    )


def test_pairs_at_threshold_share_lsh_bucket():
    texts = [" ".join(words(n, 54)[:size]) for n in range(3_000) for size in (54, 44)]
    _, _, half_keys = SimilarityConfig().sketches(pa.array(texts))
    assert all(
        (full == truncated).sum() >= 2
        for full, truncated in zip(half_keys[::2], half_keys[1::2])
    )
    assert not any(
        (left == right).any() for left, right in zip(half_keys[::2], half_keys[2::2])
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_doc = words("long", 200_000)
    ten_shingle_doc = words("ten", 14)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\nÉ",
        "a b É",
        "a b é",
        " ".join(long_doc),
        " ".join(long_doc[30_000:]),
    ]
    texts += [
        " ".join(tokens)
        for tokens in (
            long_doc[:100_000],
            ten_shingle_doc,
            ten_shingle_doc[:-2],
            ten_shingle_doc[3:],
        )
    ]
    extra_rows = [
        (None, texts[-1]),
        (None, None),
        (5, "x"),
        (90, "one text"),
        (90, "another"),
        (91, "another"),
    ]
    docs_df = documents(
        spark,
        texts + [text for _, text in extra_rows],
        [*range(len(texts)), *(id_ for id_, _ in extra_rows)],
    )
    expected = [
        (None, 7, None, True),
        (None, 0, None, True),
        (5, 1, 5, True),
        (90, 1, 90, True),
        (90, 1, 90, True),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(docs_df, "node", "size", "kept")
    )
    assert_rows_equal(
        groups_df,
        [*expected_rows(dict(enumerate(texts)), 5), *expected, (91, 1, 90, False)],
    )


def test_heavily_duplicated_rows_avoid_pairwise_comparison(spark):
    original = words("repeated", 40)
    texts = [" ".join(original), " ".join(original[:-1]), generate_text("other", 40)]
    docs_df = (
        documents(spark, texts)
        .selectExpr("*", "explode(sequence(1, 20000)) AS copy")
        .drop("copy")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_rows_equal(deduplicated_df, [(0, texts[0]), (2, texts[2])])
    assert "row_number(), 1, Partial" in final_plan(deduplicated_df)


def test_edges_stay_distributed_across_partitions(spark, monkeypatch):
    partition_counts = []
    materialize = clusters.materialize

    def materialize_spy(edges):
        partition_counts.append(edges.rdd.getNumPartitions())
        return materialize(edges)

    monkeypatch.setattr(clusters, "materialize", materialize_spy)
    texts = [" ".join(words(n, 40)[:size]) for n in range(30) for size in (40, 39)]
    with settings(spark, NO_COALESCING):
        assert_rows_equal(
            find_near_duplicate_groups(documents(spark, texts)),
            expected_rows(dict(enumerate(texts)), 5),
        )
    assert min(partition_counts) > 1


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, larger_sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_rows(larger_sample_dir, "documents")
    }
    assert_rows_equal(
        near_duplicate_report(spark, larger_sample_dir), expected_rows(texts, 4)
    )
