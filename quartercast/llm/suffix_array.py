"""A word-level suffix array over a shard of texts, with vectorized search for many query suffixes at once."""

from typing import NamedTuple

import numpy as np

from quartercast.llm.arrays import offsets_from_sizes, segment_ids, run_start_mask

# Sentinel token for the end of each query text and for query words outside the shard's vocabulary. It never matches.
NO_MATCH = -1
COMPARISON_BATCH_SIZE = 1 << 20


def insert_separators(
    token_ids: np.ndarray, offsets: np.ndarray, separators
) -> tuple[np.ndarray, np.ndarray]:
    """Append a separator to each text and return the token IDs and updated offsets."""
    new_offsets = offsets + np.arange(len(offsets))
    tokens = np.empty(new_offsets[-1], np.int32)
    tokens[np.arange(len(token_ids)) + segment_ids(offsets)] = token_ids
    tokens[new_offsets[1:] - 1] = separators
    return tokens, new_offsets


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling. The last token must be unique.

    The first sort packs as many tokens as fit into an integer key; later passes sort only the suffixes still tied.
    """
    bits_per_token = max(int(tokens.max()).bit_length(), 1)
    prefix_length = 63 // bits_per_token
    keys = tokens.astype(np.int64)
    for step in range(1, prefix_length):
        keys <<= bits_per_token
        keys[:-step] |= tokens[step:]
    order = np.arange(len(tokens))
    tied = np.arange(len(tokens))
    ranks = np.empty(len(tokens), np.int64)
    while len(tied):
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = order[tied[sort_indices]]
        is_run_start = run_start_mask(keys[sort_indices])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = ranks[order[tied]] << 32 | ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order


class SuffixArray(NamedTuple):
    """Sorted suffixes of ``tokens``. A *rank* is an index into that order. Matches never cross text boundaries."""

    tokens: np.ndarray
    bounds: np.ndarray
    order: np.ndarray
    token_ranks: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray, offsets: np.ndarray) -> "SuffixArray":
        """Build a suffix array from the token IDs and offsets of one or more texts."""
        tokens, offsets = insert_separators(
            token_ids, offsets, token_ids.max(initial=-1) + np.arange(1, len(offsets))
        )
        return cls(
            tokens,
            offsets,
            build_suffix_array(tokens),
            offsets_from_sizes(np.bincount(tokens)),
        )

    def locate(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and starting word offset of the suffix at each rank."""
        positions = self.order[ranks]
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return text_indices, positions - self.bounds[text_indices]

    def longest_matches(self, query: np.ndarray) -> np.ndarray:
        """Return, for each suffix of ``query``, the length of its longest prefix found in an indexed text."""
        starts = np.flatnonzero(query != NO_MATCH)
        lengths = np.zeros(len(query), np.int64)
        lengths[starts] = self._bisect(
            query, starts, len(query) - starts, after_equal=False
        )[1]
        return lengths

    def occurrences(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open rank range of the suffixes that start with each given span of ``query``."""
        return (
            self._bisect(query, starts, lengths, False)[0],
            self._bisect(query, starts, lengths, True)[0],
        )

    def _bisect(
        self, query, starts, lengths, after_equal: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search for each span's insertion rank and its longest common prefix (LCP) length with any suffix."""
        low = self.token_ranks[query[starts]]
        high = self.token_ranks[query[starts] + 1]
        low_lcp = np.ones_like(low)
        high_lcp = np.ones_like(low)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            suffix_starts = self.order[middle]
            query_starts = starts[active]
            limit = lengths[active]
            lcp = self._shared(
                suffix_starts,
                query,
                query_starts,
                np.minimum(low_lcp[active], high_lcp[active]),
                limit,
            )
            search_right = np.where(
                lcp == limit,
                after_equal,
                self.tokens[suffix_starts + lcp] < query[query_starts + lcp],
            )
            right_indices = active[search_right]
            left_indices = active[~search_right]
            low[right_indices], low_lcp[right_indices] = (
                middle[search_right] + 1,
                lcp[search_right],
            )
            high[left_indices], high_lcp[left_indices] = (
                middle[~search_right],
                lcp[~search_right],
            )
            active = active[low[active] < high[active]]
        return low, np.maximum(low_lcp, high_lcp)

    def _shared(self, suffix_starts, query, query_starts, lcp, limit) -> np.ndarray:
        """Extend the known common prefix lengths ``lcp`` to the first mismatch or ``limit``, in increasing strides."""
        active, stride = np.flatnonzero(lcp < limit), 1
        while len(active):
            offsets = lcp[active, None] + np.arange(stride)
            suffix_tokens = self.tokens.take(
                suffix_starts[active, None] + offsets, mode="clip"
            )
            is_equal = suffix_tokens == query.take(
                query_starts[active, None] + offsets, mode="clip"
            )
            all_equal = is_equal.all(axis=1)
            lcp[active] += np.where(all_equal, stride, is_equal.argmin(axis=1))
            active = active[all_equal & (lcp[active] < limit[active])]
            stride = min(4 * stride, 1 + COMPARISON_BATCH_SIZE // max(len(active), 1))
        return np.minimum(lcp, limit)
