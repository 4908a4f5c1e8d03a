"""Vectorized tokenization of text batches, avoiding a Python call per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from quartercast.llm.arrays import run_start_mask, splitmix64

# Byte lookup tables: 1 for a byte that is part of a word, 0 for a delimiter.
NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, flattened and dictionary-encoded with a per-batch vocabulary."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across batches."""
        return hash_words(self.vocabulary.to_pylist())[self.ids]


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Null texts are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes() if data else b"", bounds - bounds[
        0
    ]


def tokenize_runs(
    symbols: np.ndarray, char_classes: np.ndarray, bounds: np.ndarray
) -> TokenizedTexts:
    """Tokenize each text into maximal runs of symbols of the same character class. Class 0 marks delimiters."""
    in_token = char_classes != 0
    is_start = run_start_mask(char_classes)
    is_start[bounds[bounds < len(is_start)]] = True
    starts = np.flatnonzero(is_start & in_token)
    token_symbols = symbols[in_token]
    offsets = (
        np.append(np.flatnonzero(is_start[in_token]), len(token_symbols))
        * symbols.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_symbols)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, bounds),
        starts,
    )


def split_words(texts: pa.Array, byte_mask: bytes) -> TokenizedTexts:
    """Tokenize each text into runs of the bytes set in ``byte_mask``, lowercasing ASCII letters."""
    data, bounds = text_bytes(texts)
    char_classes = np.frombuffer(data.translate(byte_mask), np.uint8)
    return tokenize_runs(np.frombuffer(data.lower(), np.uint8), char_classes, bounds)


def ngram_hashes(
    hashes: np.ndarray, remaining: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each token, truncated to the ``remaining`` tokens in its text."""
    ngrams = hashes.copy()
    for offset in range(1, ngram_size):
        np.copyto(
            ngrams[:-offset],
            splitmix64(ngrams[:-offset]) + hashes[offset:],
            where=remaining[:-offset] > offset,
        )
    return ngrams
