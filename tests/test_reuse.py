"""Hit rates of a cache against one that is played through request by request."""

from __future__ import annotations

import random
from collections import OrderedDict

import numpy as np
import pytest

from tessera.operators import reuse


def played(keys: list) -> list[tuple]:
    """(capacity, requests, hits) of real caches."""
    found, capacity = [], 1
    while keys:
        cache, hits = OrderedDict(), 0
        for key in keys:
            hits += key in cache
            cache[key] = None
            cache.move_to_end(key)
            if len(cache) > capacity:
                cache.popitem(last=False)
        found.append((capacity, len(keys), hits))
        if capacity >= len(set(keys)):
            break
        capacity *= 2
    return found


def test_smaller_values_before_each():
    for n in (0, 1, 2, 7, 64, 100):
        values = np.random.default_rng(n).permutation(n)
        assert reuse.smaller_before(values).tolist() == [int((values[:i] < values[i]).sum()) for i in range(n)]


@pytest.mark.parametrize("n_keys", [1, 3, 90])
def test_rates_do_not_depend_on_blocks(spark, monkeypatch, n_keys):
    monkeypatch.setattr(reuse, "BLOCK_REQUESTS", 37)
    pick = random.Random(n_keys)
    # Made-up requests: every third is for one busy key, and some have no key at all.
    keys = [0 if pick.random() < 0.3 else pick.choice([None, *range(n_keys)][1 if n_keys == 1 else 0:]) for _ in range(400)]
    rows = [(i // 3, i, key) for i, key in enumerate(keys)]
    pick.shuffle(rows)
    rates = reuse.cache_hit_rates(spark.createDataFrame(rows, "at long, id long, key long"), ["key"], ["at", "id"])
    assert sorted(tuple(r)[:3] for r in rates.collect()) == played(keys)


def test_no_requests_have_no_rates(spark):
    assert reuse.cache_hit_rates(spark.createDataFrame([], "at long, key long"), ["key"], ["at"]).collect() == []
