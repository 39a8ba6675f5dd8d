"""Related products against a plain count over all pairs, on made-up views."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from clickflow.operators import related

VIEWS = "user_id string, product_id string"


def plain(views, n):
    seen = {}
    for user, product in views:
        if user is not None and product is not None:
            seen.setdefault(user, set()).add(product)
    shared = Counter(pair for products in seen.values() for pair in permutations(products, 2))
    partners = {}
    for (product, other), viewers in shared.items():
        partners.setdefault(product, []).append((-viewers, other))
    return {(p, rank, other, -v) for p, found in partners.items() for rank, (v, other) in enumerate(sorted(found)[:n], 1)}


@pytest.mark.parametrize(("block_size", "held"), [(512, 2_000_000), (7, 50)])
def test_every_user_counts_however_many_products_they_view(spark, monkeypatch, block_size, held):
    monkeypatch.setattr(related, "HELD_PAIRS", held)
    draw = random.Random(5)
    views = [("all", str(p)) for p in range(60)] + [(f"u{draw.randrange(40)}", str(draw.randrange(60))) for _ in range(300)]
    views += [*views[:20], ("alone", "only"), ("u1", None), (None, "1"), ("u1", ""), ("u1", " 1")]
    found = related.related_products(spark.createDataFrame(views, VIEWS), 3, block_size).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain(views, 3)


def test_no_views_give_no_rows(spark):
    assert related.related_products(spark.createDataFrame([], VIEWS)).collect() == []
