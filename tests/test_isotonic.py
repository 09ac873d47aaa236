"""Pooled rates against the best monotone partition found by trying all of them."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from ledgerscore.operators.isotonic import closest, pooled

GROUPS = st.lists(st.integers(1, 9).flatmap(lambda n: st.tuples(st.just(n), st.integers(0, n))), min_size=1, max_size=7)


def best_partition(groups, rising):
    """The monotone partition with the smallest error, by trying every way to cut the groups."""
    found = []
    for n in range(len(groups)):
        for cuts in combinations(range(1, len(groups)), n):
            edges = [0, *cuts, len(groups)]
            rates = [Fraction(sum(b for _, b in groups[i:j]), sum(t for t, _ in groups[i:j])) for i, j in zip(edges, edges[1:])]
            if all((a < b) if rising else (a > b) for a, b in zip(rates, rates[1:])):
                error = sum(t * (Fraction(b, t) - rate) ** 2 for (i, j), rate in zip(zip(edges, edges[1:]), rates) for t, b in groups[i:j])
                found.append((error, edges))
    return min(found)


@given(GROUPS)
def test_blocks_have_the_smallest_error(groups):
    errors = {}
    for rising in (True, False):
        errors[rising], edges = best_partition(groups, rising)
        blocks = pooled(groups, rising)
        assert [b.begin for b in blocks] == edges[:-1] and blocks[-1].end == len(groups)
    assert closest(groups) == pooled(groups, errors[True] <= errors[False])


def test_no_groups_have_no_blocks():
    assert closest([]) == []
