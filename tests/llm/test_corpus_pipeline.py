from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from rehouse.llm.frames import settle
from rehouse.llm.sentence_pieces import load_piece_model
from rehouse.operators.frames import literal_frame
from tests.helpers import assert_rows_equal
from tests.llm.corpus import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "rejected",
    "kept",
    "place",
    "contaminated",
    "matches",
    "secrets",
)
SYLLABLES = "ka to mi ra su ne lo ve".split()
# Dummy credential for tests.
PASSWORD = "n0t-a-real-passw0rd"


def text(seed: object, n_words: int = 120) -> str:
    return generate_text(seed, n_words, SYLLABLES)


def write_benchmark(spark, data_dir) -> str:
    benchmark_df = literal_frame(
        spark, [(1, text("item", 30))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    def make_row(id_, content, lang="xx"):
        return id_, content, lang, None, len(content or "")

    clean_rows = [make_row(n, text(n)) for n in range(30)] + [
        make_row(30, text(30, 100_000)),
        make_row(31, text(31), None),
    ]
    clean_rows += [make_row(None, text("nameless"))]
    secret_row, masked_row = (
        make_row(60, f"{text(60)} password: {value}")
        for value in (PASSWORD, "[SECRET]")
    )
    dropped_by_stage = {
        "language_id": [
            make_row(40, None),
            make_row(41, ""),
            make_row(42, "12 34"),
            make_row(43, "Это совсем другой язык", None),
        ],
        "near_dedup": [
            clean_rows[0],
            make_row(50, text(1)),
            make_row(51, text(2) + " kato"),
        ],
        "decontamination": [make_row(55, f"{text(55)} {text('item', 12)}")],
        "secret_scan": [],
    }
    rows = [
        *clean_rows,
        secret_row,
        *(row for dropped_rows in dropped_by_stage.values() for row in dropped_rows),
    ]
    docs_df = with_conflicting_columns(
        literal_frame(spark, rows, DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
    )
    data_dir = write_benchmark(spark, tmp_path)
    schema = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = settle(stage(spark, docs_df, data_dir))
        for dropped_row in dropped_by_stage[name]:
            rows.remove(dropped_row)
        rows = [
            masked_row if name == "secret_scan" and row == secret_row else row
            for row in rows
        ]
        assert docs_df.dtypes == schema
        assert_rows_equal(
            docs_df, [(*row, *CONFLICTING_COLUMNS, "a.b") for row in rows]
        )

    tokenized = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    (decoded,) = load_piece_model().decode(
        pa.array([row.token_ids for row in tokenized])
    )
    assert_rows_equal(
        zip((row.doc_id for row in tokenized), decoded), [row[:2] for row in rows]
    )


def test_later_stages_keep_null_and_empty_texts(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", None, None, 0), (3, "", None, None, 0)]
    docs_df = literal_frame(spark, rows, DOCUMENTS_SCHEMA)
    data_dir = write_benchmark(spark, tmp_path)
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs_df = settle(stage(spark, docs_df, data_dir))
    assert_rows_equal(
        docs_df.select("doc_id", "n_chars", "n_tokens"),
        [(1, None, 0), (2, 0, 0), (3, 0, 0)],
    )


def test_handles_empty_corpus(spark, tmp_path):
    literal_frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, write_benchmark(spark, tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "round_trip",
        "n_tokens",
    ]
    assert result_df.count() == 0
