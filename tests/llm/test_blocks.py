"""Tests for corpus-wide counting of the keys that blocks send to a bucket."""

from collections import Counter

import numpy as np
import pytest

from basketlens.llm.blocks import build_bucket_requests, find_repeated_keys


@pytest.mark.parametrize("enough", [1, 5])
def test_emits_hot_key_incrementally_and_counts_other_keys_exactly(enough):
    rng = np.random.default_rng(0)
    block_keys = [
        np.unique([7, *rng.integers(900, size=10)]).astype(np.uint64)
        for _ in range(200)
    ]
    counts = Counter(np.concatenate(block_keys))
    requests = [
        build_bucket_requests(
            block,
            keys,
            1,
            checks=keys.astype(np.int32),
            counts=np.ones(len(keys), np.int8),
        )
        for block, keys in reversed(list(enumerate(block_keys)))
    ]
    emitted_keys = []
    for matches in find_repeated_keys(
        (table.to_batches()[0] for table in requests), enough, portion_keys=100
    ):
        assert np.count_nonzero(matches.checks >> 32 == 7) < 10
        for block, slot, _, count, origin in zip(*matches):
            key = block_keys[block][slot]
            emitted_keys.append(key)
            assert min(count, enough + 1) == min(counts[key], enough + 1)
            assert count > enough or origin >> 16 == [
                key in keys for keys in block_keys
            ].index(True)
    assert Counter(emitted_keys) == {
        key: count for key, count in counts.items() if count > 1
    }
