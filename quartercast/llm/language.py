"""Identify the language of each text, and of each span within mixed-language texts.

A word's candidate languages are first restricted to those that use its script, then scored by naive Bayes on its
hashed character n-grams. Viterbi decoding labels the words to maximise the total score minus a penalty for each
language switch. A text's predicted language is the one assigned to the largest number of its letters.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.errors import QuartercastError
from quartercast.llm.arrays import (
    offsets_from_sizes,
    segment_ids,
    concat_ranges,
    reduce_segments,
    remaining_lengths,
    run_start_mask,
    to_lists,
    to_structs,
)
from quartercast.llm.batches import (
    to_record_batch,
    limit_batch_bytes,
    map_texts,
    iter_text_chunks,
)
from quartercast.llm.chains import viterbi, with_switching_penalty
from quartercast.llm.scripts import OTHER_SCRIPT, Alphabet, alphabet
from quartercast.llm.words import TokenizedTexts, text_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LONGEST_GRAM, GRAM_BITS = 4, 16
# Each language's count vector holds its n-gram bucket counts, followed by its word count per script.
GRAM_BUCKETS = 1 << GRAM_BITS
CELLS = GRAM_BUCKETS + OTHER_SCRIPT + 1
MIN_SCRIPT_SHARE = 0.05
# In natural-log units: the maximum penalty one word can give a language, and the penalty for a script mismatch.
WORD_FLOOR, RULED_OUT = 12.0, 1000.0
SWITCHING_PENALTY = 20.0
PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, spans: array<struct<lang: string, start: long, end: long>>>"


class _Vocabulary(NamedTuple):
    """The distinct words of a batch. ``grams[n - 1]`` holds the n-gram bucket at each character, or a sentinel."""

    lengths: np.ndarray
    scripts: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, letters: Alphabet) -> "_Vocabulary":
        data, byte_offsets = text_bytes(words.vocabulary)
        code_points = np.frombuffer(data, np.uint32)
        lengths = np.diff(byte_offsets) // 4
        offsets = offsets_from_sizes(lengths + 2)
        padded = np.full(offsets[-1], ord(" "), np.uint32)
        padded[concat_ranges(offsets[:-1] + 1, lengths)] = code_points
        remaining = remaining_lengths(offsets)
        hashes = np.zeros_like(padded)
        ngrams = []
        for shift in range(LONGEST_GRAM):
            hashes = ((hashes ^ (hashes >> 15)) + np.roll(padded, -shift)) * np.uint32(
                0x9E3779B1
            )
            ngrams.append(
                np.where(remaining > shift, hashes >> (32 - GRAM_BITS), GRAM_BUCKETS)
            )
        return cls(
            lengths,
            letters.script[code_points[byte_offsets[:-1] // 4]],
            np.array(ngrams, np.intp),
            offsets,
        )


def _count_cells(
    letters: Alphabet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(CELLS))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                words = letters.split(texts)[0]
                vocabulary = _Vocabulary.of(words, letters)
                word_counts = np.bincount(words.ids).astype(float)
                weights = np.repeat(word_counts, np.diff(vocabulary.bounds))
                for buckets in vocabulary.grams:
                    counts[lang][:GRAM_BUCKETS] += np.bincount(
                        buckets, weights, GRAM_BUCKETS + 1
                    )[:-1]
                counts[lang][GRAM_BUCKETS:] += np.bincount(
                    vocabulary.scripts, word_counts, OTHER_SCRIPT + 1
                )
    for lang, lang_counts in counts.items():
        nonzero = np.flatnonzero(lang_counts)
        yield to_record_batch(
            lang=pa.repeat(lang, len(nonzero)),
            cell=nonzero,
            count=lang_counts[nonzero].astype(np.int64),
        )


class LanguageModel(NamedTuple):
    """Per-language log-probabilities of each n-gram bucket, and a mask of the scripts each language uses."""

    languages: list[str]
    gram_scores: np.ndarray
    writes: np.ndarray
    letters: Alphabet

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit on every ``text`` with a non-null ``lang``. Each task emits only counts, at most 65,558 per language."""
        limit_batch_bytes(docs.sparkSession)
        labelled_df = docs.filter(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string"), "text"
        )
        if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise QuartercastError(
                f"a language model holds at most {MAX_LANGUAGES} languages"
            )
        partial_counts = labelled_df.mapInArrow(
            partial(_count_cells, alphabet()), "lang string, cell long, count long"
        )
        totals = (
            partial_counts.groupBy("lang", "cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = sorted(totals["lang"].unique().to_pylist()) or [UNDETERMINED]
        counts = np.zeros((CELLS, len(languages)))
        counts[
            totals["cell"].to_numpy(),
            pc.index_in(totals["lang"], pa.array(languages)).to_numpy(),
        ] = totals["count"]
        ngram_freqs, script_freqs = (
            part / np.maximum(part.sum(axis=0), 1)
            for part in np.split(counts, [GRAM_BUCKETS])
        )
        # N-grams of different lengths cover the same characters, so average their scores to avoid overcounting.
        gram_scores = np.vstack(
            [
                np.log(ngram_freqs + 0.1 / GRAM_BUCKETS) / LONGEST_GRAM,
                np.zeros(len(languages)),
            ]
        )
        return cls(
            languages,
            gram_scores.astype(np.float32),
            script_freqs >= MIN_SCRIPT_SHARE,
            alphabet(),
        )

    def word_scores(self, vocabulary: _Vocabulary) -> np.ndarray:
        """Score each word per language, with the best at 0. All languages tie if none uses the word's script."""
        char_scores = sum(
            self.gram_scores.take(buckets, axis=0) for buckets in vocabulary.grams
        )
        is_candidate = self.writes[vocabulary.scripts]
        scores = np.where(
            is_candidate,
            reduce_segments(np.add, char_scores, vocabulary.bounds),
            np.finfo(np.float32).min,
        )
        relative_scores = np.maximum(
            scores - scores.max(axis=1, keepdims=True), -WORD_FLOOR
        )
        return np.where(
            is_candidate == is_candidate.any(axis=1, keepdims=True),
            relative_scores,
            np.float32(-RULED_OUT),
        )

    def predict(
        self, texts: pa.Array, penalty: float = SWITCHING_PENALTY
    ) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``spans`` for each text. See :func:`identify_languages` for details."""
        words, text_offsets, has_letter = self.letters.split(texts)
        vocabulary = _Vocabulary.of(words, self.letters)
        scores = self.word_scores(vocabulary).take(words.ids, axis=0)
        labels = label_words(scores, words.bounds, penalty)
        text_ids = segment_ids(words.bounds)
        word_lengths = vocabulary.lengths[words.ids]
        n_languages = len(self.languages)

        span_offsets = np.append(
            np.flatnonzero(run_start_mask(text_ids * n_languages + labels)), len(labels)
        )
        first_word = span_offsets[:-1]
        last_word = span_offsets[1:] - 1
        span_scores = reduce_segments(np.add, scores, span_offsets, np.float64)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        letter_counts = reduce_segments(np.add, word_lengths, span_offsets)[:, None]
        text_span_offsets = np.searchsorted(first_word, words.bounds)
        best_lang = reduce_segments(
            np.add,
            letter_counts * (labels[first_word, None] == np.arange(n_languages)),
            text_span_offsets,
        ).argmax(axis=1)
        expected_letters = reduce_segments(
            np.add,
            letter_counts * odds / odds.sum(axis=1, keepdims=True),
            text_span_offsets,
        )
        confidence = expected_letters[
            np.arange(len(best_lang)), best_lang
        ] / np.maximum(expected_letters.sum(axis=1), 1)

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        text_start = text_offsets[text_ids[first_word]]
        start = words.starts[first_word] - text_start
        end = words.starts[last_word] + word_lengths[last_word] - text_start
        return to_structs(
            lang_pred=lang_codes.take(np.where(has_letter, best_lang, n_languages)),
            score=confidence * has_letter * self.writes.any(),
            spans=to_lists(
                to_structs(
                    lang=lang_codes.take(labels[first_word]), start=start, end=end
                ),
                text_span_offsets,
            ),
        )


def label_words(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the highest-scoring label sequence for each text, with a cost of ``penalty`` per language switch.

    Viterbi decoding is skipped when no span of a text can outscore its best single label by ``penalty``, even with
    the best label for every word. In that case, no switch can improve the total score.
    """
    word_counts = np.diff(offsets)
    labels = np.repeat(
        reduce_segments(np.add, scores, offsets, np.float64).argmax(axis=1), word_counts
    )
    alternative_scores = scores.T.copy()
    baseline_scores = alternative_scores[labels, np.arange(len(labels))]
    alternative_scores[labels, np.arange(len(labels))] -= RULED_OUT
    gains = alternative_scores.max(axis=0) - baseline_scores
    cumulative_gains = np.cumsum(gains, dtype=np.float64)
    max_span_gain = reduce_segments(
        np.maximum,
        cumulative_gains - np.minimum.accumulate(cumulative_gains - gains),
        offsets,
    )
    texts_to_decode = np.flatnonzero(max_span_gain >= penalty)
    word_indices = concat_ranges(offsets[texts_to_decode], word_counts[texts_to_decode])
    labels[word_indices] = viterbi(
        scores[word_indices],
        offsets_from_sizes(word_counts[texts_to_decode]),
        with_switching_penalty(penalty, scores.shape[1]),
    )
    return labels


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = SWITCHING_PENALTY
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, spans`` for each row of ``docs``, predicted only from its full ``text``.

    ``spans`` holds the ``lang``, ``start`` and ``end`` of each span, with offsets in code points. ``score`` is the
    expected fraction of letters in ``lang_pred``, so it is low for ambiguous and mixed-language texts. Ties are broken
    by language sort order. Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    model was fitted on no data.
    """
    chunk_size = (16 << 20) // max(len(model.languages), 8)
    prediction = map_texts(
        partial(model.predict, penalty=penalty), "text", PREDICTION_SCHEMA, chunk_size
    )
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )
