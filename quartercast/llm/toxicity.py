"""Score text toxicity with logistic regression on hashed unigrams, bigrams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013). Each
feature has its own learning rate, and L1 regularization keeps nearly all weights at exactly zero, so the model sent
to the executors is small. Shards of the training sample are fitted in parallel and their weights are averaged.
"""

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.arrays import (
    offsets_from_sizes,
    distinct,
    segment_ids,
    remaining_lengths,
    splitmix64,
    sigmoid,
)
from quartercast.llm.batches import ROW_BYTES, map_texts, iter_text_chunks
from quartercast.llm.frames import labelled_texts, working_tables
from quartercast.llm.words import ALPHANUMERIC_MASK, hash_words, split_words

# A feature ID is a 39-bit hash, with the next bit set for word pairs. IDs are non-negative, so -1 marks the intercept.
PAIR, FEATURE_BITS, INTERCEPT = 1 << 39, 40, -1
MAX_SKIPPED_WORDS = 2
FILTER_SIZE = 1 << 20


def hashed_features(texts: pa.Array) -> np.ndarray:
    """Return the feature IDs of all texts, including duplicates, with the text index packed above ``FEATURE_BITS``."""
    spaced = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", r" \0 ")
    words = split_words(spaced, ALPHANUMERIC_MASK)
    casefolded = [
        word.decode(errors="replace").casefold().encode()
        for word in words.vocabulary.to_pylist()
    ]
    hashes = hash_words(casefolded)[words.ids]
    text_bits = segment_ids(words.bounds) << FEATURE_BITS
    remaining = remaining_lengths(words.bounds)
    keys = [text_bits | (hashes >> 25).view(np.int64)]
    bigram_prefix = splitmix64(hashes)
    skipgram_prefix = splitmix64(~hashes)
    for distance in range(1, MAX_SKIPPED_WORDS + 2):
        pairs = (bigram_prefix if distance == 1 else skipgram_prefix)[
            :-distance
        ] + hashes[distance:]
        keys.append(
            (text_bits[:-distance] | PAIR | (pairs >> 25).view(np.int64))[
                remaining[:-distance] > distance
            ]
        )
    return np.concatenate(keys)


class ToxicityModel(NamedTuple):
    """Sparse logistic regression model: sorted feature IDs, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic. Features are deduplicated within each text."""
        prefilter = np.zeros(FILTER_SIZE, bool)
        prefilter[self.features % FILTER_SIZE] = True
        keys = hashed_features(texts)
        text_ids, features = np.divmod(
            distinct(keys[prefilter[keys & (FILTER_SIZE - 1)]]), 1 << FEATURE_BITS
        )
        idx = np.minimum(
            np.searchsorted(self.features, features), len(self.features) - 1
        )
        margins = np.bincount(
            text_ids, self.weights[idx] * (self.features[idx] == features), len(texts)
        )
        return pa.array(sigmoid(self.intercept + margins))

    def score(self, text_col: str = "text") -> Column:
        """Apply :meth:`probabilities` to a column. Null and empty texts are scored by the intercept alone."""
        return map_texts(self.probabilities, text_col, "double")


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer with per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1

    def weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        """Compute weights from each feature's adjusted gradient sum ``z`` and the L2 norm of its past gradients."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + grad_norm) / self.alpha + self.l2
        )

    def fit(self, examples, num_features: int) -> np.ndarray:
        """Fit ``num_features`` weights online from ``(distinct feature indices, values, label)`` examples."""
        z_state = np.zeros(num_features)
        norm_state = np.zeros(num_features)
        for features, values, label in examples:
            z = z_state[features]
            grad_norm = norm_state[features]
            weights = self.weights(z, grad_norm)
            gradient = (sigmoid(weights @ values) - label) * values
            norm_state[features] = new_norm = np.sqrt(
                grad_norm * grad_norm + gradient * gradient
            )
            z_state[features] = (
                z + gradient - (new_norm - grad_norm) / self.alpha * weights
            )
        return self.weights(z_state, norm_state)


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trainer for :class:`ToxicityModel`.

    ``max_documents`` limits the labelled sample, ``shard_bytes`` the training text per task, and ``max_weights``
    the model size. A feature's value is its absolute log-count ratio between the classes, with a pseudocount of
    ``smoothing`` documents; word pairs are scaled by ``pair_value``. Each epoch drops a fraction ``dropout`` of a
    text's features, so that a toxic term gets its own weight even if it always co-occurs with others.
    """

    ftrl: Ftrl = Ftrl()
    epochs: int = 8
    dropout: float = 0.45
    smoothing: float = 4.0
    pair_value: float = 0.25
    max_documents: int = 30_000
    shard_bytes: int = 6 << 20
    max_weights: int = 1 << 18

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "toxic"
    ) -> ToxicityModel:
        """Fit on the ``docs`` (``doc_id, text``) labelled 0 or 1 in ``labels``. If none are, all texts score 0."""
        with working_tables() as materialize:
            examples = materialize(
                labelled_texts(docs, labels, label_col, self.max_documents).distinct()
            )
            total_bytes = (
                examples.agg(
                    F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)
                ).first()[0]
                or 1
            )
            shard_id = F.pmod(
                F.xxhash64("text", "doc_id"), ceil(total_bytes / self.shard_bytes)
            )
            by_shard = examples.withColumn("shard", shard_id).groupBy("shard")
            weights_df = materialize(
                by_shard.applyInArrow(
                    lambda t: self._fit_shard(t), "feature long, weight double"
                )
            )
            # Decimal sums are exact, so the model does not depend on the order in which the shards arrive.
            weight_sum = (
                F.sum(F.col("weight").cast("decimal(18, 9)"))
                .cast("double")
                .alias("weight")
            )
            n_shards, intercept = (
                weights_df.filter(F.col("feature") == INTERCEPT)
                .agg(F.count("*"), weight_sum)
                .first()
            )
            summed_df = (
                weights_df.filter(F.col("feature") != INTERCEPT)
                .groupBy("feature")
                .agg(weight_sum)
            )
            top_weights = (
                summed_df.orderBy(F.abs("weight").desc(), "feature")
                .limit(self.max_weights)
                .toArrow()
            )
        features, weights = (
            column.to_numpy() for column in top_weights.sort_by("feature").columns
        )
        return ToxicityModel(
            features,
            weights / max(n_shards, 1),
            intercept / n_shards if n_shards else -np.inf,
        )

    def _fit_shard(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        labels = shard["label"].to_numpy()
        vocabulary, docs = _shared_features(shard["text"].combine_chunks())
        values = np.append(self._values(vocabulary, docs, labels), 3.0)
        rng = np.random.default_rng(0)

        def iter_examples():
            for _ in range(self.epochs):
                for row in rng.permutation(len(docs)):
                    active_features = np.append(
                        docs[row][rng.random(len(docs[row])) >= self.dropout],
                        len(vocabulary),
                    )
                    yield active_features, values[active_features], labels[row]

        weights = self.ftrl.fit(iter_examples(), len(values)) * values
        if not weights.any():
            weights[-1] = np.log(
                (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
            )
        keep_mask = np.append(weights[:-1] != 0, True)
        return pa.table(
            {
                "feature": np.append(vocabulary, INTERCEPT)[keep_mask],
                "weight": weights[keep_mask],
            }
        )

    def _values(
        self,
        vocabulary: np.ndarray,
        features_by_text: list[np.ndarray],
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return each feature's absolute log-count ratio (Wang and Manning, "Baselines and bigrams", 2012)."""
        counts = np.zeros((2, len(vocabulary)))
        for features, label in zip(features_by_text, labels, strict=True):
            counts[label, features] += 1
        class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        log_clean, log_toxic = np.log(counts / class_fractions + self.smoothing)
        return np.abs(log_toxic - log_clean) * np.where(
            vocabulary & PAIR, self.pair_value, 1
        )


def _shared_features(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vocabulary of features that occur in at least two texts, and each text's indices into it."""
    by_text = []
    for chunk in iter_text_chunks(texts):
        text_ids, features = np.divmod(
            distinct(hashed_features(chunk)), 1 << FEATURE_BITS
        )
        by_text += np.split(
            features,
            offsets_from_sizes(np.bincount(text_ids, minlength=len(chunk)))[1:-1],
        )
    all_features = np.concatenate(by_text)
    all_features.sort()
    vocabulary = distinct(all_features[1:][all_features[1:] == all_features[:-1]])
    padded = np.append(vocabulary, INTERCEPT)
    indices = (np.searchsorted(vocabulary, features) for features in by_text)
    return vocabulary, [
        idx[padded[idx] == features]
        for idx, features in zip(indices, by_text, strict=True)
    ]


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows whose full ``text`` scores below ``threshold``, preserving all columns."""
    return docs.filter(model.score() < threshold)
