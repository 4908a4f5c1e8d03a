"""Tests for PII detection against reference regexes. All names, numbers, addresses and keys are synthetic."""

import re
from random import Random

import numpy as np
import pytest

from quartercast.llm.label_model import fit_label_model
from quartercast.llm.pii import SpanClassifier, detect_pii, redact
from tests.helpers import physical_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_documents,
    with_conflicting_columns,
)

KEY = "3f9a1c77be0d4e52a8b6c1d09e7f3a42"
REDACTION_CASES = {
    "Write to kim.o@example.org or +1 (555) 010-2233.": "Write to [EMAIL] or [PHONE].",
    "😀é 10.0.0.7, 4111 1111 1111 1111 é": "😀é [IP], [CARD] é",
    f'token = "{KEY}"': 'token = "[SECRET]"',
    "Dear Zorla Quent, and Maria Okafor too": "Dear [PERSON], and [PERSON] too",
    "Her SSN is 219-09-9999; call 555 010 2233": "Her SSN is [NATIONAL_ID]; call [LOCAL_PHONE]",
    "born on 1984-02-11, lives at 12 Maple Tree Road": "born on [BIRTH_DATE], lives at [ADDRESS]",
    "pay GB82 WEST 1234 5698 7654 32 or kim [at] example [dot] org": "pay [ACCOUNT] or [SPELLED_EMAIL]",
    "4111111111111111 5500005555555559": "[ACCOUNT] [ACCOUNT]",
}
CLEAN_TEXTS = [
    None,
    "",
    f"commit {KEY}",
    "Apache License, Version 2.0",
    "Der Der Der",
    "Chen Chen",
]
CLEAN_TEXTS += ["2020-01-31 order 1234567890123456"]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def plain_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def certain_spans(docs_df, classifier):
    rows = sorted(detect_pii(docs_df, classifier).collect())
    return [[span[:3] for span in row.spans if span.certain] for row in rows]


@pytest.fixture(scope="module")
def classifier(spark):
    return SpanClassifier.fit(make_documents(spark, [*REDACTION_CASES, *CLEAN_TEXTS]))


def test_certain_spans_match_reference_regexes(spark, classifier):
    rng = Random(0)
    fragments = [
        *"01.@-_+ (é😀\n",
        "a",
        "255.",
        "256.",
        "007.",
        "1.2.3",
        "a@b.c",
        "+1 555",
    ]
    fragments += ["4111 1111", "1111-1111", "4111111111111111"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)] + [
        "a@b.c_d@e.f",
        None,
        "",
    ]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert certain_spans(make_documents(spark, texts), classifier) == expected


def test_handles_long_character_runs_and_many_spans(spark, classifier):
    texts = [
        "a" * 300_000 + " @ [",
        "7" * 300_000,
        "1 " * 100_000,
        "x@y" + ".z" * 100_000,
        "é a@b.cd" * 5000,
    ]
    expected = [
        [],
        [],
        [],
        [("email", 0, 200_003)],
        [("email", 8 * n + 2, 8 * n + 8) for n in range(5000)],
    ]
    assert certain_spans(make_documents(spark, texts), classifier) == expected


def test_redaction_replaces_only_pii(spark, classifier):
    cases = [
        (None, text, expected_text) for text, expected_text in REDACTION_CASES.items()
    ] + [(1, text, text) for text in CLEAN_TEXTS] * 2
    redacted_df = redact(
        with_conflicting_columns(make_documents(spark, [row[:2] for row in cases])),
        classifier,
    )
    assert not re.search("Python|Exchange", physical_plan(redacted_df))
    assert to_multiset(redacted_df.collect()) == to_multiset(
        (doc_id, expected_text, *CONFLICTING_COLUMNS)
        for doc_id, _, expected_text in cases
    )


def test_expectation_maximisation_distinguishes_reliable_from_random_labelers():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.85, 0.7, 0.5, 0.5])
    true_labels = rng.choice([-1, 1], 20_000)
    is_correct = rng.random((len(true_labels), 6)) < accuracies
    votes = (
        true_labels[:, None]
        * np.where(is_correct, 1, -1)
        * (rng.random(is_correct.shape) < 0.8)
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.reliabilities == pytest.approx(accuracies, abs=0.1)
    model_predictions = model.posterior(votes) > 0.5
    majority_predictions = votes.sum(axis=1) > 0
    assert (
        np.mean(model_predictions == (true_labels > 0))
        > np.mean(majority_predictions == (true_labels > 0)) + 0.02
    )


@pytest.mark.parametrize("scale", [1, 10**3, 10**9])
@pytest.mark.parametrize("commonest", [(1, 0), (-1, 0), (0, 0)])
def test_predictions_are_stable_when_one_vote_pattern_dominates(scale, commonest):
    votes = np.array([commonest, (1, 0), (-1, 0), (0, 0), (1, 1)])
    model = fit_label_model(votes, scale * np.array([1000, 1, 1, 1, 1]))
    assert (model.posterior(votes[1:]) > 0.5).tolist() == [True, False, False, True]


def test_handles_empty_input(spark):
    docs_df = make_documents(spark, [])
    assert detect_pii(docs_df, SpanClassifier.fit(docs_df)).collect() == []
