"""Tests for language identification using synthetic languages."""

from random import Random

import pytest

from quartercast.llm.language import LanguageModel, identify_languages
from tests.llm.corpora import make_documents, with_conflicting_columns

SYLLABLES = {
    "north": "ska ved tor ing ul er an".split(),
    "south": "ma ri co la ción er an".split(),
    "east": "до ма ри ско вет".split(),
    "isles": "山 川 の は 人".split(),
}


def generate_text(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (generate_text(rng, lang, 80), lang) for lang in SYLLABLES for _ in range(20)
    ]
    rows += [(None, "north"), ("", "mute"), ("skaved " * 1000, None)]
    return LanguageModel.fit(
        with_conflicting_columns(
            spark.createDataFrame(rows, "text string, lang string")
        )
    )


def collect_language_predictions(spark, model, texts):
    return sorted(
        identify_languages(
            with_conflicting_columns(make_documents(spark, texts)), model
        ).collect()
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rng, languages = Random(1), list(SYLLABLES) * 30
    rows = collect_language_predictions(
        spark, model, [generate_text(rng, lang, 8).upper() for lang in languages]
    )
    assert [row.lang_pred for row in rows] == languages and all(
        0.9 < row.score <= 1 for row in rows
    )


def test_segments_mixed_text_at_language_boundaries_but_not_loanwords(spark, model):
    text_with_loanword = "skaved torul " * 9 + "maricola " + "vedtor " * 9
    segments = [
        ("north", text_with_loanword),
        ("south", "marico lación " * 5),
        ("east", "дома"),
        ("isles", "山の川"),
    ]
    text = "😀 " + "".join(segment for _, segment in segments)
    [row] = collect_language_predictions(spark, model, [text])
    assert [(lang, text[start:end]) for lang, start, end in row.spans] == [
        (lang, segment.strip()) for lang, segment in segments
    ]
    assert row.lang_pred == "north" and 0.6 < row.score < 0.8


def test_handles_edge_case_texts(spark, model):
    rng = Random(2)
    long_text = (
        generate_text(rng, "north", 5000) + " " + generate_text(rng, "south", 20_000)
    )
    *non_alphabetic_rows, unseen_script_row, long_text_row = (
        collect_language_predictions(
            spark, model, [None, "", "12 ?! 😀", "́", (3, None), "αβγ", long_text]
        )
    )
    assert [row[1:3] for row in non_alphabetic_rows] == [("und", 0.0)] * 5
    assert (
        unseen_script_row[1:3] == ("east", 0.25) and long_text_row.lang_pred == "south"
    )


def test_handles_empty_input(spark, model):
    untrained_model = LanguageModel.fit(
        spark.createDataFrame([], "text string, lang string")
    )
    assert (
        collect_language_predictions(spark, untrained_model, ["word"])[0][1:3]
        == ("und", 0.0)
        and collect_language_predictions(spark, model, []) == []
    )
