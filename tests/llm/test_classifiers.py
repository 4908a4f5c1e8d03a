"""Test the toxicity and quality classifiers on held-out rows. All toxic and low-quality texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quartercast.llm.additive_model import CyclicBoosting
from quartercast.llm.quality import fit_quality_model, quality_score
from quartercast.llm.quality_features import FEATURES, text_features
from quartercast.llm.toxicity import Ftrl, ToxicityTrainer, drop_toxic
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    random_text,
    with_conflicting_columns,
)


def make_labels(spark, label_col, labels):
    invalid_rows = [(None, 1), (0, None), (1, 7), (-5, 1)]
    return spark.createDataFrame(
        [*enumerate(labels), *enumerate(labels[:9]), *invalid_rows],
        f"doc_id long, {label_col} int",
    )


def test_ftrl_matches_reference_update_and_keeps_weak_features_at_zero():
    weights = Ftrl(alpha=0.5, beta=1, l1=0.2, l2=1).fit(
        [(np.array([0, 2]), np.array([2.0, 0.3]), 1)], 3
    )
    assert weights.tolist() == [pytest.approx((1 - 0.2) / ((1 + 1) / 0.5 + 1)), 0, 0]


@pytest.fixture(scope="module")
def remarks():
    """Return texts and labels where toxicity comes from a unigram or an ordered skip-gram with a 1-2 word gap."""
    rng = Random(0)
    phrases = [
        ("Blockhead!", 1),
        ("go {} away", 1),
        ("away {} go", 0),
        ("go", 0),
        ("away", 0),
        ("", 0),
    ]
    sampled_phrases = rng.choices(phrases, k=1500)

    def make_text(phrase: str) -> str:
        return f"{random_text(rng, 8)} {phrase.format(random_text(rng, rng.randint(1, 2)))} {random_text(rng, 8)}"

    return [make_text(phrase) for phrase, _ in sampled_phrases], [
        label for _, label in sampled_phrases
    ]


def test_toxicity_model_learns_unigrams_and_skip_grams_regardless_of_partitioning(
    spark, remarks
):
    texts, labels = remarks
    docs = with_conflicting_columns(make_documents(spark, texts))
    trainer = ToxicityTrainer(shard_bytes=100_000)
    model, repartitioned_model = (
        trainer.fit(docs.repartition(n), make_labels(spark, "toxic", labels[:1200]))
        for n in (1, 5)
    )
    assert (
        np.mean(
            (model.probabilities(pa.array(texts[1200:])).to_numpy() >= 0.5)
            == labels[1200:]
        )
        > 0.97
    )
    assert len(model.features) < 200 and all(
        map(np.array_equal, model, repartitioned_model)
    )

    long_text = "filler " * 300_000
    edge_cases = [
        (1, None),
        (1, None),
        (None, ""),
        (2, long_text),
        (3, long_text + "“BLOCKHEAD”"),
    ]
    filtered_docs = drop_toxic(
        with_conflicting_columns(make_documents(spark, edge_cases)), model
    )
    assert filtered_docs.columns == docs.columns and to_multiset(
        row[:2] for row in filtered_docs.collect()
    ) == to_multiset(edge_cases[:4])


@pytest.mark.parametrize("labels", [[], [0, 0]])
def test_drop_toxic_keeps_all_rows_without_positive_labels(spark, labels):
    docs = make_documents(spark, [None, "word"])
    model = ToxicityTrainer().fit(docs, make_labels(spark, "toxic", labels))
    assert (
        drop_toxic(docs, model).count() == 2
        and drop_toxic(docs.limit(0), model).collect() == []
    )


def test_text_features_match_hand_computed_values():
    null_features, features = text_features(
        pa.array([None, "Aa aa 12.\n\nAa aa 12.\n###"])
    )
    expected = {
        "bytes": 24,
        "words": 7,
        "words_per_line": 7 / 3,
        "upper_case": 2 / 24,
        "symbols": 3 / 24,
    }
    expected |= {"immediate_repeats": 2 / 7, "distinct_words": 3 / 7}
    expected |= {"commonest_word": 4 / 7, "commonest_triple": 2 / 7}
    expected |= {
        "words_without_letters": 3 / 7,
        "distinct_lines": 2 / 3,
        "lines_ending_in_a_stop": 2 / 3,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    ) and not null_features.any()


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)
    main_effects_model, interaction_model = (
        CyclicBoosting(pairs=n, pair_cycles=60).fit(features[:3000], labels[:3000])
        for n in (0, 1)
    )
    accuracies = [
        np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])
        for model in (main_effects_model, interaction_model)
    ]
    assert (
        accuracies[0] < 0.6
        and accuracies[1] > 0.9
        and (1, 3) in interaction_model.tables
    )


def test_quality_model_scores_held_out_and_edge_case_texts(spark):
    rng = Random(1)
    transforms = [
        str,
        str,
        lambda text: text.replace(" ", " | "),
        str.upper,
        lambda text: text[:6] * 40,
    ]
    sampled_transforms = rng.choices(transforms, k=400)
    texts = [fn(random_text(rng, rng.randint(20, 200))) for fn in sampled_transforms]
    labels = [int(fn is str) for fn in sampled_transforms]
    docs = with_conflicting_columns(
        make_documents(
            spark, [*texts, None, "", random_text(rng, 200) + " | x" * 300_000]
        )
    )
    model = fit_quality_model(
        docs, make_labels(spark, "quality", labels[:300]), max_documents=250
    )
    *scores, null_score, empty_score, long_text_score = (
        row[1] for row in sorted(docs.select("doc_id", quality_score(model)).collect())
    )
    assert (
        [score >= 0.5 for score in scores[300:]] == labels[300:]
        and 0 <= null_score == empty_score <= 1
        and long_text_score < 0.5
    )


def test_quality_score_defaults_to_half_without_labels(spark):
    docs = make_documents(spark, ["word"])
    model = fit_quality_model(docs.limit(0), make_labels(spark, "quality", []))
    assert docs.select(quality_score(model)).collect() == [(0.5,)]
