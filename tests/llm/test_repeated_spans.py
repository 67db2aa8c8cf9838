from __future__ import annotations

import random

import numpy as np
import pytest

from rehouse.llm.multikey_sort import multikey_ranks
from rehouse.llm.queries import repeated_span_report
from rehouse.llm.repeated_spans import remove_repeated_spans
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    find_repeated_ranges,
    sha256,
    with_conflicting_columns,
)


def remove_ranges(text: str | None, ranges: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(ranges):
        del data[start:end]
    return bytes(data)


@pytest.mark.parametrize("shape", [(0, 8), (1, 3), (50, 0), (500, 5), (500, 27)])
def test_multikey_rank_equals_number_of_smaller_rows(shape):
    strings = np.random.default_rng(0).choice(
        np.array([0, 0, 0, 0, 0, 0, 1, 255], np.uint8), shape
    )
    rows = [row.tobytes() for row in strings]
    assert multikey_ranks(strings).tolist() == [sorted(rows).index(row) for row in rows]


@pytest.mark.parametrize("length", [7, 200])
def test_repeated_spans_are_exact_when_hot_keys_cross_bucket_boundaries(spark, length):
    rng = random.Random(length)
    passage = generate_text("passage", 150)
    line = generate_text("line", 25)

    def sample_excerpt() -> str:
        start = rng.randrange(400)
        return passage[start : start + length + rng.randint(-2, 60)]

    texts = [generate_text("copy", 60)] * 150 + [
        f"{generate_text(n, 30)}{line}{generate_text(-n, 30)}" for n in range(1, 200)
    ]
    texts += [
        f"{generate_text((n, 1), 9)}{sample_excerpt()}{generate_text((n, 2), 9)}"
        for n in range(12)
    ]
    texts += [
        f"{delimiter}{generate_text(n, 60)[: length + n % 3 - 1]}{delimiter}"
        for n in range(300, 360)
        for delimiter in "<>"
    ]
    texts += ["a" * length, "b" * (length + 1), "é" * 400, "cd" * 150 + "e"]
    actual = collect_sorted(
        remove_repeated_spans(
            documents(spark, texts), length, bucket_bytes=1 if length > 7 else 40_000
        )
    )
    assert [list(map(tuple, row.removed)) for row in actual] == find_repeated_ranges(
        texts, length
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    passage = generate_text("passage", 80)
    long_text = generate_text("long", 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text}#{passage}",
        generate_text(1, 70),
        generate_text(1, 70),
        generate_text(2, 70),
        f"{passage}!",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 21, 21, 21, None]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "id", "digest", "row", "spans", "Kept"
    )
    actual = remove_repeated_spans(docs).collect()
    expected = {texts[-5]: f"{long_text}#", texts[-4]: "", texts[-1]: "!"}
    assert len(actual) == len(texts)
    assert all(
        row.kept == expected.get(row.text, row.text or "").encode() for row in actual
    )
    assert actual[0][2:-2] == ("id", "digest", "row", "spans", "a.b")


def test_empty_table(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0


def test_report_matches_python_reference(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    ranges = find_repeated_ranges([doc["text"] for doc in docs], 200)
    for row, doc, spans in zip(
        collect_sorted(repeated_span_report(spark, sample_dir)),
        docs,
        ranges,
        strict=True,
    ):
        sizes = (
            len(doc["text"].encode()),
            sum(end - start for start, end in spans),
            len(spans),
        )
        assert tuple(row) == (
            doc["doc_id"],
            *sizes,
            sha256(remove_ranges(doc["text"], spans)),
        )


def test_heavily_duplicated_rows_get_the_same_spans(spark):
    duplicate_text = generate_text("repeated", 60)
    unique_text = generate_text("other", 60)
    duplicates_df = (
        documents(spark, [duplicate_text], [None])
        .selectExpr("*", "explode(sequence(1, 20000)) AS copy")
        .drop("copy")
    )
    cleaned_df = remove_repeated_spans(
        duplicates_df.union(documents(spark, [unique_text]))
    )
    assert {
        bytes(kept): n for kept, n in cleaned_df.groupBy("kept").count().collect()
    } == {b"": 20_000, unique_text.encode(): 1}
