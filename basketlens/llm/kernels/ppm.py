"""Byte-level prediction by partial matching with escape method C, exclusions and static counts.

An n-gram is packed into an integer: the lowest byte is the predicted symbol and the higher bytes
are the context, most recent first.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketlens.llm.kernels.arrays import Ragged, change_mask

# One level of a context tree, stored as plain arrays so it can be broadcast: sorted ``grams`` with
# their ``counts``, and sorted ``contexts`` with their ``totals``, number of distinct ``symbols``,
# and ``excludes``, those symbols' count in the next shorter context (excluded after an escape).
Level = dict[str, np.ndarray]

_SPACES = int.from_bytes(b" " * 8)


def normalize_letters(texts: pa.Array) -> Ragged:
    """Lowercase UTF-8 text and collapse runs of ASCII non-letters to a space; drop a leading run.

    Digits, punctuation and case say more about a text's source than about its language.
    """
    data, offsets = Ragged.of_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    normalized = Ragged(np.where(is_letter, data, np.uint8(ord(" "))), offsets)
    return normalized.where(is_letter | follows_letter[:-1])


def byte_grams(texts: Ragged, order: int) -> Ragged:
    """Pack each byte with its ``order`` preceding bytes, left-padding each text with spaces."""
    padded = np.pad(texts.values, (7, 1))
    grams = np.ndarray(len(texts.values), ">i8", padded, strides=1).astype(np.int64)
    for position in range(order):
        indices = texts.offsets[:-1][texts.sizes > position] + position
        text_mask = gram_mask(position)
        grams[indices] = grams[indices] & text_mask | _SPACES & ~text_mask
    grams &= gram_mask(order)
    return Ragged(grams, texts.offsets)


def gram_mask(order: int) -> int:
    """Return the bitmask for an n-gram with ``order`` context bytes."""
    return (1 << 8 * (order + 1)) - 1


def build_context_tree(
    counts_by_order: Sequence[tuple[np.ndarray, np.ndarray]],
) -> list[Level]:
    """Build the tree from sorted n-grams and counts for orders 0 and up.

    Every n-gram's suffixes must be present.
    """
    tree = []
    for order, (grams, counts) in enumerate(counts_by_order):
        context_starts = np.flatnonzero(change_mask(grams >> 8))
        if tree:
            suffix_idx = np.searchsorted(
                tree[-1]["grams"], grams & gram_mask(order - 1)
            )
            suffix_counts = tree[-1]["counts"][suffix_idx]
        else:
            # Order -1 is uniform: each of the 256 byte values has a count of 1.
            suffix_counts = np.ones_like(counts)
        level = {
            "grams": grams,
            "counts": counts,
            "contexts": grams[context_starts] >> 8,
            "totals": np.add.reduceat(counts, context_starts),
            "symbols": np.diff(context_starts, append=len(grams)),
            "excludes": np.add.reduceat(suffix_counts, context_starts),
        }
        tree.append(level)
    return tree


def code_lengths(tree: list[Level], grams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's symbol given its context.

    Backs off from the longest known context. An unseen symbol costs an escape, whose count is the
    number of distinct symbols in that context. Those symbols are then excluded at lower orders.
    """
    bits = np.zeros(len(grams))
    excluded = np.zeros(len(grams))
    pending = np.arange(len(grams))
    for order, level in reversed(list(enumerate(tree))):
        if not len(level["grams"]):
            continue
        queries = grams[pending] & gram_mask(order)
        context_idx, has_context = _lookup_sorted(level["contexts"], queries >> 8)
        gram_idx, has_gram = _lookup_sorted(level["grams"], queries)
        escapes = level["symbols"][context_idx]
        weight = np.where(has_gram, level["counts"][gram_idx], escapes)
        total_weight = level["totals"][context_idx] - excluded[pending] + escapes
        bits[pending[has_context]] += np.log2(
            total_weight[has_context] / weight[has_context]
        )
        excluded[pending[has_context]] = level["excludes"][context_idx[has_context]]
        pending = pending[~has_gram]
    bits[pending] += np.log2(256 - excluded[pending])
    return bits


def _lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries
