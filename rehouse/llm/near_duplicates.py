"""Near-duplicate detection using MinHash LSH with tensored banding.

Each document gets several half keys, each built from a few minhashes. Every pair of half keys forms an LSH table key
(Andoni and Indyk, 2006), so 60 minhashes yield 190 tables of 6 hashes each. Documents that share a table key are
candidates, and an edge is added only after verification against the full shingle sets.

Buckets are never collected or expanded into all pairs. Identical sets are deduplicated first. Each document is then
compared with one pivot, the most representative member of its buckets, which connects most of any large group.
Members of buckets that still span multiple components go through an exact prefix filter, which finds every edge
among them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rehouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    sorted_unique,
)
from rehouse.llm.frames import with_arrow_columns, settle
from rehouse.llm.words import split_words
from rehouse.operators.clusters import connected_components
from rehouse.operators.joins import lookup_join, shuffle_lookup_join

WORD_BYTES = rb"[^\x20\x09-\x0D]"
# Shingling needs about 20x the input size in memory, and a Python worker retains its peak allocation.
TEXT_BYTES_PER_BATCH = 1 << 20
PARITY_BITS = 1024
IS_MIXED_SQL = "min(component) < max(component) AS is_mixed"


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings. Texts are near-duplicates if their word shingles have Jaccard similarity >= ``percent``.

    With the default keys, candidate generation misses 1 in 75,000 pairs at exactly 80 percent similarity, and
    1 in 6 million at 85 percent.
    """

    shingle_words: int = 5
    percent: int = 80
    n_half_keys: int = 20
    hashes_per_half: int = 3

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingles of each text as 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words, offsets = split_words(texts, WORD_BYTES)
        encoded = words.dictionary_encode()
        n_words = np.diff(offsets)
        padding = self.shingle_words - 1
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        padded = np.insert(
            hashes[encoded.indices.to_numpy()], np.repeat(offsets[1:], padding), 0
        )
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            shingles = mix64(shingles + padded[shift : shift + len(shingles)])
        starts = offsets[:-1] + padding * np.arange(len(n_words))
        counts = np.maximum(n_words - padding, n_words > 0)
        sets = [
            sorted_unique(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]
        set_offsets = lengths_to_offsets(
            [len(shingle_set) for shingle_set in sets]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            set_offsets, np.concatenate(sets).view(np.int64)
        )

    def sets_and_parities(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, list[np.ndarray]]:
        """Return each text's shingle set and a parity bitmap in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        sets = self.shingle_sets(texts)
        bits = (
            offsets_to_run_ids(sets.offsets.to_numpy()) * PARITY_BITS
            + sets.values.to_numpy() % PARITY_BITS
        )
        flipped, n_flips = np.unique(bits, return_counts=True)
        is_odd = np.zeros(len(texts) * PARITY_BITS, bool)
        is_odd[flipped] = n_flips % 2
        return sets, list(np.packbits(is_odd).view(np.int64).reshape(len(texts), -1))

    def sketches(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[bytes], list[np.ndarray]]:
        """Return the size, 128-bit digest and half keys of each text's shingle set."""
        sets = self.shingle_sets(texts)
        shingles = sets.values.to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        nonempty = np.flatnonzero(np.diff(offsets))
        digests = np.zeros((len(texts), 2), np.uint64)
        half_keys = np.zeros((len(texts), self.n_half_keys), np.uint64)
        digests[nonempty] = np.column_stack(
            [
                np.add.reduceat(hashes, offsets[nonempty])
                for hashes in (shingles, mix64(shingles))
            ]
        )
        seeds = mix64(
            np.arange(1, self.n_half_keys * self.hashes_per_half + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        for i, multiplier in enumerate(seeds | np.uint64(1)):
            key_idx = i // self.hashes_per_half
            minhashes = np.minimum.reduceat(shingles * multiplier, offsets[nonempty])
            half_keys[nonempty, key_idx] = mix64(
                half_keys[nonempty, key_idx] + minhashes
            )
        return (
            np.diff(offsets),
            [digest.tobytes() for digest in digests],
            list(half_keys.view(np.int64)),
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and ``kept`` for each row.

    Words are split on ASCII whitespace, A to Z are lowercased, and texts are never truncated. Null texts and texts
    with no words match nothing. Rows with a null id also match nothing and are kept with a null component.
    Rows with the same id are treated as one document with the edges of all their texts.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("node"),
        F.col("text").cast("string").alias("text"),
    )
    raw_sketches = _map_texts(
        texts, similarity.sketches, "size bigint, digest binary, halves array<bigint>"
    )
    valid_digest_sql = "IF(size > 0 AND node IS NOT NULL, digest, NULL) AS digest"
    sketches = settle(
        raw_sketches.selectExpr("node", "size", valid_digest_sql, "halves")
    )
    deduplicated = settle(
        sketches.where("digest IS NOT NULL")
        .groupBy("digest", "halves")
        .agg(F.min("node").alias("node"))
    )

    collisions = _count_pivot_collisions(deduplicated)
    candidates = collisions.selectExpr("explode(array(node, pivot)) AS node").distinct()
    sets = shuffle_lookup_join(texts, candidates, ["node"], "left_semi").distinct()
    sets = settle(
        _map_texts(
            sets,
            similarity.sets_and_parities,
            "shingles array<bigint>, parity array<bigint>",
        )
    )

    best_pivots = collisions.groupBy("node").agg(
        F.expr("max_by(pivot, struct(n_tables, pivot)) AS other")
    )
    initial_roots = connected_components(
        _verify_candidate_pairs(best_pivots, sets, similarity.percent)
    )
    unresolved = _with_component(
        sets.join(
            _filter_mixed_buckets(collisions, initial_roots), "node", "left_semi"
        ),
        initial_roots,
    )
    pairs = settle(
        _find_cross_component_candidates(settle(unresolved), similarity.percent)
    )
    edges = initial_roots.union(
        _verify_candidate_pairs(pairs, sets, similarity.percent)
    )
    roots = connected_components(edges)

    components = _with_component(deduplicated, roots).select("digest", "component")
    component = F.coalesce("component", "node")
    return lookup_join(sketches.drop("halves"), components, "digest").select(
        F.col("node").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group: the first when ordered by id, then text.

    All rows with a null id are kept.
    """
    kept_ids = (
        find_near_duplicate_groups(docs, similarity)
        .where("kept")
        .select("doc_id")
        .distinct()
    )
    without_text = F.struct("*").dropFields("text")
    rows = docs.select(
        without_text.alias("row"),
        "text",
        F.col("doc_id").cast("bigint").alias("doc_id"),
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    # Rank before joining so that each task prunes rows of a skewed id ahead of the single shuffle both steps share.
    deduplicated = (
        rows.withColumn("place", row_number)
        .where("place = 1")
        .join(kept_ids.hint("shuffle_hash"), "doc_id")
    )
    return docs.where(F.col("doc_id").isNull()).unionByName(
        deduplicated.select("row.*", "text")
    )


def _map_texts(
    df: DataFrame, compute: Callable[[pa.Array], tuple], schema: str
) -> DataFrame:
    return with_arrow_columns(
        df, F.col("text"), compute, schema, TEXT_BYTES_PER_BATCH
    ).drop("text")


def _count_pivot_collisions(sketches: DataFrame) -> DataFrame:
    """Count the LSH tables in which each ``node`` falls in a bucket represented by another node, the ``pivot``.

    A half key unique to one document cannot be part of a shared table key, so only shared half keys are paired. The
    pivot is the member with the most frequent half keys: in a group of edited copies, the least edited one.
    """
    half_keys = sketches.select("node", F.explode("halves").alias("half"))
    shared_keys = settle(half_keys.groupBy("half").count().where("count > 1"))
    node_keys = lookup_join(half_keys, shared_keys, "half", "inner").groupBy("node")
    priority = F.shiftleft(F.floor(1024 * F.log(F.sum("count"))), 47) + F.pmod(
        "node", F.lit(1 << 47)
    )
    node_keys = settle(
        node_keys.agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            priority.alias("priority"),
        )
    )
    members = (
        node_keys.selectExpr("*", "posexplode(halves) AS (place, first)")
        .selectExpr(
            "node", "priority", "first", "explode(slice(halves, 1, place)) AS second"
        )
        .selectExpr("node", "priority", "xxhash64(first, second) AS bucket")
    )
    pivots = members.groupBy("bucket").agg(
        F.max_by("node", "priority").alias("pivot"), F.count("*").alias("n")
    )
    with_pivot = lookup_join(
        members.drop("priority"),
        settle(pivots.where("n > 1").drop("n")),
        "bucket",
        "inner",
    )
    return settle(
        with_pivot.where("node != pivot")
        .groupBy("node", "pivot")
        .agg(F.count("*").alias("n_tables"))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the (``node``, ``other``) pairs that meet the exact Jaccard threshold, as edges to the ``lower`` id."""
    sets = sets.select("node", "shingles")
    joined = lookup_join(
        lookup_join(pairs, sets, "node", "inner"),
        sets.toDF("other", "others"),
        "other",
        "inner",
        like=pairs,
    )
    n_common = F.size(F.array_intersect("shingles", "others")).cast("bigint")
    n_total = F.size("shingles").cast("bigint") + F.size("others")
    similar = joined.where((100 + min_percent) * n_common >= min_percent * n_total)
    return similar.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS lower"
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("component", F.coalesce("lower", "node"))
        .drop("lower")
    )


def _filter_mixed_buckets(collisions: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the pivots whose buckets span multiple components, along with all members of those buckets."""
    members = collisions.selectExpr(
        "explode(array(node, pivot)) AS node", "pivot"
    ).distinct()
    pivot_flags = (
        _with_component(members, roots).groupBy("pivot").agg(F.expr(IS_MIXED_SQL))
    )
    mixed_pivots = pivot_flags.where("is_mixed").select("pivot")
    return (
        lookup_join(collisions, mixed_pivots, "pivot", "left_semi")
        .select("node")
        .union(mixed_pivots)
        .distinct()
    )


def _find_cross_component_candidates(sets: DataFrame, min_percent: int) -> DataFrame:
    """Use prefix filtering to find all cross-component document pairs that could meet the similarity threshold.

    Such a pair can only share shingles that occur in multiple components. Its overlap is at most the number of
    shingles either document has from their rarest shared shingle onward, in frequency order. This bounds the size of
    a match and usually rules out all matches: documents that only share a passage are never joined, nor are two
    members of a shingle's main component. The remaining pairs are filtered by the Hamming distance between their
    parity bitmaps.
    """
    occurrences = sets.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    frequencies = occurrences.groupBy("shingle").agg(
        F.count("*").alias("n"), F.expr(IS_MIXED_SQL)
    )
    shared = lookup_join(
        occurrences,
        settle(frequencies.where("is_mixed").drop("is_mixed")),
        "shingle",
        "inner",
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("n"), "shingle"))
        .cast("bigint")
    )
    prefixes = shared.withColumn("overlap", max_overlap).where(
        f"100 * overlap >= {min_percent} * size"
    )
    max_match_size_sql = (
        f"{100 + min_percent} * overlap DIV {min_percent} - size AS room"
    )
    prefixes = settle(
        prefixes.selectExpr("shingle", "node", "component", "size", max_match_size_sql)
    )

    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("room").alias("room"),
    )
    shingle_bounds = component_stats.groupBy("shingle").agg(
        F.expr("max_by(component, struct(n, component)) AS main"),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        F.count("*").alias("n_components"),
    )
    candidates = lookup_join(
        prefixes, shingle_bounds.where("n_components > 1"), "shingle", "inner"
    )
    candidates = candidates.where("room >= least_size AND size <= most_room").select(
        *prefixes.columns, "main"
    )
    candidates = settle(candidates.join(sets.select("node", "parity"), "node"))
    non_main_candidates = candidates.where("component != main").select(
        "shingle", F.struct("*").alias("other")
    )
    hamming_sql = " + ".join(
        f"bit_count(parity[{word}] ^ other.parity[{word}])"
        for word in range(PARITY_BITS // 64)
    )
    pairs = lookup_join(candidates, non_main_candidates, "shingle", "inner").where(
        f"""component != other.component AND size <= other.room AND other.size <= room
        AND {100 + min_percent} * ({hamming_sql}) <= {100 - min_percent} * (size + other.size)"""
    )
    return pairs.selectExpr(
        "greatest(node, other.node) AS node", "least(node, other.node) AS other"
    ).distinct()
