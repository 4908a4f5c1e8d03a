"""Language-agnostic text quality features: lengths, character class ratios and repetition."""

import string

import numpy as np
import pyarrow as pa

from quartercast.llm.arrays import (
    segment_ids,
    reduce_segments,
    remaining_lengths,
    run_start_mask,
    splitmix64,
)
from quartercast.llm.words import (
    NON_WHITESPACE_MASK,
    ngram_hashes,
    split_words,
    text_bytes,
)

CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": rb"#$%&*+/<=>@[\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    "bytes",
    "words",
    "word_length",
    "words_per_line",
    *CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "words_without_letters",
    "immediate_repeats",
    "distinct_words",
    "commonest_word",
    "distinct_triples",
    "commonest_triple",
    "distinct_lines",
    "commonest_line",
    "lines_ending_in_a_stop",
)
LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
NON_NEWLINE_MASK = bytes(byte != ord("\n") for byte in range(256))


def _byte_membership_mask(data: bytes, char_class: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in char_class for byte in range(256))), np.uint8
    )


def _flagged_fraction(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_segments(np.add, flags, offsets, np.int32) / np.maximum(
        np.diff(offsets), 1
    )


def _diversity_ratios(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return each segment's distinct-value ratio and the relative frequency of its most common value."""
    is_run_start = run_start_mask(
        np.sort(segment_ids(offsets) << 44 | (hashes >> 20).view(np.int64))
    )
    run_lengths = np.zeros(len(is_run_start), np.int32)
    run_lengths[is_run_start] = np.diff(
        np.flatnonzero(is_run_start), append=len(is_run_start)
    )
    return [
        _flagged_fraction(is_run_start, offsets),
        reduce_segments(np.maximum, run_lengths, offsets)
        / np.maximum(np.diff(offsets), 1),
    ]


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per full text. All but the first four are ratios; empty text yields zeros."""
    data, offsets = text_bytes(texts)
    words = split_words(texts, NON_WHITESPACE_MASK)
    lines = split_words(texts, NON_NEWLINE_MASK)
    vocab_data, vocab_offsets = text_bytes(words.vocabulary)
    word_lengths = np.diff(vocab_offsets)[words.ids]
    word_counts = np.diff(words.bounds)
    has_no_letters = (
        reduce_segments(
            np.maximum, _byte_membership_mask(vocab_data, LETTERS), vocab_offsets
        )
        == 0
    )
    line_data, line_offsets = text_bytes(lines.vocabulary)
    word_hashes = words.hashes()
    remaining_words = remaining_lengths(words.bounds)
    columns = [
        np.diff(offsets),
        word_counts,
        _flagged_fraction(word_lengths, words.bounds),
        word_counts / np.maximum(np.diff(lines.bounds), 1),
        *(
            _flagged_fraction(_byte_membership_mask(data, char_class), offsets)
            for char_class in CHARACTER_CLASSES.values()
        ),
        _flagged_fraction(word_lengths <= 3, words.bounds),
        _flagged_fraction(word_lengths >= 20, words.bounds),
        _flagged_fraction(has_no_letters[words.ids], words.bounds),
        _flagged_fraction(
            (np.roll(words.ids, -1) == words.ids) & (remaining_words > 1), words.bounds
        ),
        *_diversity_ratios(word_hashes, words.bounds),
        *_diversity_ratios(
            splitmix64(ngram_hashes(word_hashes, remaining_words, 3)), words.bounds
        ),
        *_diversity_ratios(lines.hashes(), lines.bounds),
        _flagged_fraction(
            _byte_membership_mask(line_data, b'.!?"\r')[line_offsets[1:] - 1][
                lines.ids
            ],
            lines.bounds,
        ),
    ]
    return np.column_stack(columns).astype(np.float32)
