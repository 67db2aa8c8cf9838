from __future__ import annotations

import zlib

import pytest

from rehouse.llm.language_id import identify_languages, train_language_model
from rehouse.llm.queries import language_predictions
from rehouse.operators.frames import literal_frame
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Three synthetic languages with overlapping syllables.
SYLLABLES = {
    "aa": "ka to mi ra su ne".split(),
    "bb": "ka to ül ör sch en".split(),
    "cc": "ra ne ción es ló y".split(),
}
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    edge_case_rows = [
        (None, "aa"),
        ("", "bb"),
        ("123", "dd"),
        ("unlabelled", None),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(
            literal_frame(spark, rows + edge_case_rows, SCHEMA), "n", "seed", "passage"
        )
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    texts = [generate_text("new", 12, syllables) for syllables in SYLLABLES.values()]
    texts += [
        texts[1].upper(),
        generate_text(1, 2_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 200_000, SYLLABLES["cc"]),
        texts[0],
    ]
    predictions = collect_sorted(
        identify_languages(
            with_conflicting_columns(documents(spark, texts), "Score", "row"), model
        )
    )
    assert [row.lang_pred for row in predictions] == [
        "aa",
        "bb",
        "cc",
        "bb",
        "cc",
        "aa",
    ]
    assert all(0.9 < row.score <= 1 and not row.rejected for row in predictions)
    assert predictions[0][1:] == predictions[-1][1:] and predictions[0][2:4] == (
        "row",
        "a.b",
    )


def test_rejects_texts_without_letters_or_in_unseen_scripts(spark, model):
    texts = [
        None,
        "",
        "12 + 3 = 15 😀",
        "Это совсем другой язык",
        "这是另一种语言",
        "qwxz vbfg jjkq pdfh",
    ]
    predictions = collect_sorted(identify_languages(documents(spark, texts), model))
    assert all(row.rejected for row in predictions)
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert {row.lang_pred for row in predictions[3:]} <= set(SYLLABLES)


def test_empty_tables_and_single_language(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    assert identify_languages(documents(spark, [None]), model).first().rejected
    for rows, expected in (
        ([], ("und", 0.0, False)),
        ([("some words", "en")], ("en", 1.0, False)),
    ):
        trivial_model = train_language_model(literal_frame(spark, rows, SCHEMA))
        assert (
            identify_languages(documents(spark, ["words"]), trivial_model).first()[2:]
            == expected
        )


def test_held_out_accuracy(spark, larger_sample_dir):
    docs = read_table_rows(larger_sample_dir, "documents")
    predictions = collect_sorted(language_predictions(spark, larger_sample_dir))
    assert [row.held_out for row in predictions] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0 for doc in docs
    ]
    is_correct = [
        row.lang_pred == doc["lang"] and not row.rejected
        for row, doc in zip(predictions, docs)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
