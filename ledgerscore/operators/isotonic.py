"""Default rates that only rise or only fall, fitted by pooling neighbours.

Groups are few - bins of a feature, or values of the points - so the fit works
on counts that a grouped pass has already made.  Rates are compared as exact
fractions: groups with equal rates always end up in one block.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple


class Block(NamedTuple):
    """Neighbouring groups, from ``begin`` up to before ``end``, that share one rate."""

    begin: int
    end: int
    total: int
    bad: int


def pooled(groups: list[tuple[int, int]], rising: bool = True) -> list[Block]:
    """Blocks of the ordered groups ``(total, bad)`` whose rates strictly rise, or strictly fall.

    Their rates are the monotone function closest to the groups' own rates, in
    squares weighted by the totals.  Totals must be above 0.
    """
    blocks: list[Block] = []
    for place, (total, bad) in enumerate(groups):
        new = Block(place, place + 1, total, bad)
        while blocks and _in_order(new, blocks[-1]) != rising:
            before = blocks.pop()
            new = Block(before.begin, new.end, before.total + new.total, before.bad + new.bad)
        blocks.append(new)
    return blocks


def _in_order(new: Block, before: Block) -> bool | None:
    """Whether the rate rises to the new block; None if it stays."""
    change = new.bad * before.total - before.bad * new.total
    return change > 0 if change else None


def closest(groups: list[tuple[int, int]]) -> list[Block]:
    """The rising or the falling blocks, whichever fit the groups better; rising ones on a tie."""
    # Both are fitted to the same rates, so the larger sum of squares has the smaller error.
    explained = lambda blocks: sum(Fraction(b.bad ** 2, b.total) for b in blocks)
    return max((pooled(groups, rising) for rising in (True, False)), key=explained)
