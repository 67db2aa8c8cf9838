"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from importlib import resources

from pyspark.sql import DataFrame, Row, SparkSession

from rehouse.operators.frames import literal_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0",
    "1234 !?",
    "x",
    "Größe 𝔘𝔫𝔦 😀 漢字 \ufeff▁",
    "<s> </s> <unk>",
]
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(
    seed: object, n: int, syllables: Sequence[str] = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 6))) for _ in range(n)]


def generate_text(
    seed: object, n: int, syllables: Sequence[str] = string.ascii_lowercase
) -> str:
    return " ".join(words(seed, n, syllables))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return literal_frame(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus ``a.b``, which needs quoting, each with its own name as a literal value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in (*names, "a.b")))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def statement(name: str) -> str:
    return resources.files("rehouse.llm").joinpath(f"sql/{name}.sql").read_text()


def find_repeated_ranges(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + length]
        for data in encoded
        for offset in range(len(data) - length + 1)
    )
    ranges = []
    for data in encoded:
        mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if counts[data[offset : offset + length]] > 1:
                mask[offset : offset + length] = b"x" * length
        ranges.append([run.span() for run in re.finditer(b"x+", mask)])
    return ranges


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def find_near_duplicate_clusters(
    texts: Mapping[int, str | None], shingle_size: int
) -> dict[int, int]:
    """Map each document ID to the smallest ID in its cluster, linking pairs with Jaccard similarity of at least 0.8."""
    shingle_sets = {id_: shingles(text, shingle_size) for id_, text in texts.items()}
    inverted_index = defaultdict(list)
    clusters = {id_: {id_} for id_ in texts}
    for id_, doc_shingles in shingle_sets.items():
        for other_id, n_common in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if other_id not in clusters[id_] and 100 * n_common >= 80 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - n_common
            ):
                merged = clusters[id_] | clusters[other_id]
                clusters.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(id_)
    return {id_: min(cluster) for id_, cluster in clusters.items()}


def find_pattern_spans(
    text: str | None, with_names: bool = False
) -> list[tuple[str, int, int]]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
