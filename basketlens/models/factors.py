"""Factorized softmax loss for lines with shared features, such as customer-level metrics.

A margin is a sum over features, so a line's odds (unnormalized probabilities) are the product of
two factors: one for the shared features and one for the rest. Exponentials are computed once per
distinct factor, leaving a multiplication per line. This module runs on executors and depends only
on NumPy.
"""

from __future__ import annotations

import numpy as np

# Batch size, chosen so that a batch's odds fit in the CPU cache.
_LINES_AT_A_TIME = 2048
# Clip margins to this minimum so that products never become subnormal floats, which are slow.
_LOWEST_MARGIN = -36
# Clipping stays within rounding error for lines whose true label has at least these odds.
_LEAST_OWN_ODDS = 1e-7


def factorize(block: np.ndarray, shared: int) -> tuple | None:
    """Dictionary-encode a block in two parts, or return ``None`` if its cardinality is too high.

    Returns the distinct *heads* (the first ``shared`` features and the label), the distinct *tails*
    (the remaining features), and each distinct line's head index, tail index and count.
    """
    heads, head_ids = _unique_columns(block[[*range(shared), -1]])
    tails, tail_ids = _unique_columns(block[shared:-1])
    if 2 * (heads.shape[1] + tails.shape[1]) > block.shape[1]:
        return None
    pair_ids, counts = np.unique(
        head_ids * tails.shape[1] + tail_ids, return_counts=True
    )
    encoded = (*np.divmod(pair_ids, tails.shape[1]), counts)
    return heads, tails, *[x.astype(np.min_scalar_type(x.max())) for x in encoded]


def summed_loss(
    factorized: tuple, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed cross-entropy, gradient and skipped lines for a :func:`factorize` result.

    Lines are skipped if their true-label odds are too low to compute accurately as a product. They
    are returned as an unencoded block, whose loss and gradient the caller must add.
    """
    heads, tails, *encoded = factorized
    shared = len(heads) - 1
    num_classes = len(weights)
    step = _LINES_AT_A_TIME
    tail_odds = np.empty((tails.shape[1], num_classes), np.float32)
    for start in range(0, len(tail_odds), step):
        batch = slice(start, start + step)
        tail_odds[batch] = _margins_to_odds(weights[:, shared:-1] @ tails[:, batch])
    buffer = np.empty((2, step, num_classes), np.float32)
    ones = np.ones(num_classes, np.float32)
    loss = 0.0
    gradient = np.zeros(weights.shape)
    skipped = []
    for start in range(0, len(encoded[0]), step):
        head_ids, tail_ids, counts = (
            x[start : start + step].astype(np.intp) for x in encoded
        )
        margins = (
            weights[:, :shared] @ heads[:-1, head_ids[0] : head_ids[-1] + 1]
            + weights[:, -1:]
        )
        odds = tail_odds.take(tail_ids, 0, buffer[0, : len(tail_ids)], "clip")
        odds *= _margins_to_odds(margins).take(
            head_ids - head_ids[0], 0, buffer[1, : len(head_ids)], "clip"
        )
        batch_heads = heads.take(head_ids, axis=1)
        lines = np.concatenate(
            [batch_heads[:-1], tails.take(tail_ids, axis=1), batch_heads[-1:]]
        )
        label_indices = np.arange(0, odds.size, num_classes) + lines[-1].astype(np.intp)
        label_odds = odds.take(label_indices)
        totals = odds @ ones
        skip_indices = np.flatnonzero(label_odds < _LEAST_OWN_ODDS)
        skipped.append(lines.take(skip_indices.repeat(counts[skip_indices]), axis=1))
        counts[skip_indices], lines[-1] = 0, 1
        odds.put(label_indices, label_odds - totals)
        loss += np.log(totals / label_odds) @ counts
        gradient += (lines * (counts.astype(np.float32) / totals) @ odds).T
    return loss, gradient, np.concatenate(skipped, axis=1)


def _unique_columns(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``values`` and the inverse indices that reconstruct it."""
    order = np.lexsort(values)
    sorted_values = values.take(order, axis=1)
    inverse = np.empty_like(order)
    is_first = np.append(
        True, (sorted_values[:, 1:] != sorted_values[:, :-1]).any(axis=0)
    )
    inverse[order] = is_first.cumsum() - 1
    return sorted_values.compress(is_first, axis=1), inverse


def _margins_to_odds(margins: np.ndarray) -> np.ndarray:
    """Convert each column of ``margins`` in place to a row of odds, scaled to a maximum of 1."""
    margins -= margins.max(axis=0)
    return np.exp(margins.clip(_LOWEST_MARGIN, 0, out=margins), out=margins).T
