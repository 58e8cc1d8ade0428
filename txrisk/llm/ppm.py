"""Prediction by partial matching (Cleary and Witten, 1984) with escape method C and symbol exclusion.

An n-gram is a symbol byte and its ``order`` preceding context bytes, packed into a little-endian integer: the symbol
is the most significant byte, followed by the nearest context byte. N-grams are the leaves of the context trie, which
stores contexts in reverse order. All contexts that end in the same two bytes therefore form one *branch*. Within a
branch, the third byte selects a subtree that can be processed independently, given the counts of its three ancestors.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from txrisk.llm.arrays import ArrowColumn, to_byte_buffers, sliding_uint64, lower_bytes

ALPHABET_SIZE = 256
BRANCH_DEPTH = 2
# This byte never occurs in UTF-8. It pads the context at the start of a text and serves as the end-of-text symbol.
BOUNDARY = 0xFF


def extract_ngrams(texts: ArrowColumn, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and n-grams of ASCII-lowercased texts: one n-gram per byte, plus one for the end of text."""
    offsets, data = to_byte_buffers(texts)
    padded = np.insert(lower_bytes(data), np.repeat(offsets, order), BOUNDARY)
    text_indices = np.arange(len(offsets))
    is_ngram = np.ones(len(padded) - order, bool)
    for padding in range(1, order):
        is_ngram[(offsets + order * text_indices)[1:] - padding] = False
    ngrams = sliding_uint64(padded, "<")[:-order][is_ngram]
    ngrams &= np.uint64(ALPHABET_SIZE ** (order + 1) - 1)
    return offsets + text_indices, ngrams.view(np.int64)


def log10_probabilities(
    ngrams: np.ndarray,
    counts: np.ndarray,
    order: int,
    ancestor_counts: Sequence[np.ndarray],
) -> np.ndarray:
    """Return the log10 probability of each n-gram's symbol given its context.

    ``ngrams`` holds the distinct n-grams of complete subtrees of one branch, and ``counts`` their training counts,
    which may be zero. ``ancestor_counts`` holds the per-symbol counts at the branch node, its parent and the root.
    Prediction starts at the longest context and escapes to shorter ones until the symbol is found. The escape count
    is the number of candidate symbols in the context, and escaping excludes those symbols from shorter contexts.
    """
    log_probs = np.zeros(len(ngrams))
    pending = np.ones(len(ngrams), bool)
    for context_stats in _iter_backoff_counts(ngrams, counts, order, ancestor_counts):
        count, total, n_distinct = np.broadcast_arrays(*context_stats)
        active = pending & (total > 0)
        log_probs[active] += np.log10(
            np.where(count > 0, count, n_distinct)[active]
            / (total + n_distinct)[active]
        )
        pending &= count == 0
    return log_probs


def _iter_backoff_counts(
    ngrams: np.ndarray,
    counts: np.ndarray,
    order: int,
    ancestor_counts: Sequence[np.ndarray],
) -> Iterator[tuple]:
    """Yield counts for each context from the n-gram's leaf to the root, then for the uniform order -1 model.

    Each item holds the count of the n-gram's symbol, followed by the total and distinct counts of the candidate
    symbols: those seen in this context but not in the previous, longer one.
    """
    symbols, contexts = np.divmod(ngrams, ALPHABET_SIZE**order)
    # The previously visited node, and a mask selecting one n-gram for each symbol seen at that node.
    child = np.zeros(len(ngrams), np.int64)
    child_seen = np.zeros(len(ngrams), bool)
    for depth in range(order, BRANCH_DEPTH, -1):
        node = np.unique(contexts >> 8 * (order - depth), return_inverse=True)[1]
        _, first_index, edge = np.unique(
            node * ALPHABET_SIZE + symbols, return_index=True, return_inverse=True
        )
        count = _sum_by_group(edge, counts)
        seen = (first_index[edge] == np.arange(len(ngrams))) & (count > 0)
        total = _sum_by_group(node, counts) - _sum_by_group(child, child_seen * count)
        yield count, total, _sum_by_group(node, seen) - _sum_by_group(child, child_seen)
        child, child_seen = node, seen

    branch_counts, *lower_order_counts = ancestor_counts
    count = branch_counts[symbols]
    excluded = branch_counts > 0
    yield count, branch_counts.sum() - _sum_by_group(
        child, child_seen * count
    ), excluded.sum() - _sum_by_group(child, child_seen)
    for symbol_counts in lower_order_counts:
        yield symbol_counts[symbols], symbol_counts[~excluded].sum(), np.count_nonzero(
            symbol_counts[~excluded]
        )
        excluded = symbol_counts > 0
    yield np.ones(len(ngrams)), np.count_nonzero(~excluded), 0


def _sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(groups, values)[groups]
