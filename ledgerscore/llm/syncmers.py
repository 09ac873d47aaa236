"""Document fingerprints from closed syncmers.

Of all runs of five words, those are anchors whose smallest inner pair of words
(by hash) is the first or the last one.  Whether a run is an anchor depends on
its own words alone, not on its neighbours, so the same passage has the same
anchors in every text: their positions line up, and an edit disturbs only the
anchors it touches.  About half of all runs qualify.

The fingerprint holds every anchor with its place, so it grows with the text.
Two texts are alike as far as they share anchors in the same order: of all
anchors that both have, those count that lie about equally far apart in the two.
Everything is built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 5
INNER_WORDS = 2
# Matching anchors may be moved against each other by this part of the longer text.
SLACK = 1 / 8
# An anchor is one number: 31 bits of its hash, its place, and a bit that tells two texts apart.
HASH_AT = 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body and its lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def anchors(text: Column) -> Column:
    """Closed syncmers of a text as an array of ``(place, hash)``, ``place`` being the first word's index.

    A text with words but without an anchor, such as one of fewer than five
    words, has a single one for all its words; a null or blank text has none.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    inner_runs = RUN_WORDS - INNER_WORDS

    def choose(word: Column) -> Column:
        pairs = F.zip_with(word, F.slice(word, 2, F.greatest(F.size(word) - 1, F.lit(0))), lambda a, b: F.hash(a, b))
        places = F.when(F.size(word) >= RUN_WORDS, F.sequence(F.lit(0), F.size(word) - RUN_WORDS))

        def at_edge(pair: Column) -> Column:
            def test(i: Column) -> Column:
                edge = F.least(F.get(pair, i), F.get(pair, i + inner_runs))
                return edge <= F.least(*(F.get(pair, i + n) for n in range(1, inner_runs)))

            return F.transform(F.filter(places, test), lambda i: F.struct(
                i.alias("place"), F.hash(F.get(pair, i), F.get(pair, i + 2), F.get(word, i + RUN_WORDS - 1)).alias("hash")))

        whole = F.when(F.size(word) > 0, F.array(F.struct(F.lit(0).alias("place"), F.hash(word).alias("hash"))))
        return _let(_let(pairs, at_edge), lambda found: F.when(F.size(found) > 0, found).otherwise(
            F.coalesce(whole, F.array().cast("array<struct<place:int,hash:int>>"))))

    return _let(F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.hash(w)), choose)


def fingerprint(text: Column) -> Column:
    """All distinct anchors of a text with the place where each stands first, sorted by hash.

    An anchor is packed into one number, which keeps sorting and matching fast.
    Equal texts have equal fingerprints; a null or blank text has an empty one.
    """
    packed = F.transform(anchors(text), lambda a: F.shiftleft(a["hash"].cast("long").bitwiseAND(F.lit(0x7FFFFFFF)), HASH_AT)
                         .bitwiseOR(F.shiftleft(a["place"].cast("long"), 1)))
    return _let(F.sort_array(packed), lambda all_: F.filter(
        all_, lambda a, i: (i == 0) | (F.shiftright(a, HASH_AT) != F.shiftright(F.get(all_, i - 1), HASH_AT))))


def _place(anchor: Column) -> Column:
    return F.shiftright(anchor.bitwiseAND(F.lit((1 << HASH_AT) - 1)), 1)


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors of two fingerprints that match in order; 1 if both have none.

    Sorted together, an anchor that both texts have stands next to itself.  The
    distances between its two places are sorted in turn, and the largest number
    of them within ``SLACK`` of the longer text is what matches.
    """
    def compare(merged: Column) -> Column:
        moved = F.array_compact(F.transform(merged, lambda x, i: F.when(
            (i > 0) & (F.shiftright(x, HASH_AT) == F.shiftright(F.get(merged, i - 1), HASH_AT)),
            (_place(x) - _place(F.get(merged, i - 1))) * F.when(x.bitwiseAND(F.lit(1)) == 1, 1).otherwise(-1))))

        def longest(distances: Column, slack: Column) -> Column:
            # The run of distances that fits grows by one whenever a longer one fits.
            return F.aggregate(F.transform(distances, lambda d, i: F.struct(d.alias("d"), i.alias("i"))), F.lit(0), lambda best, x: best + F.when(
                x["d"] - F.get(distances, x["i"] - best) <= slack, 1).otherwise(0)) / (F.size(merged) - F.size(distances))

        slack = F.array_max(F.transform(merged, _place)) * SLACK
        return F.when(F.size(merged) == 0, F.lit(1.0)).otherwise(
            _let(F.sort_array(moved), lambda distances: _let(slack, lambda most: longest(distances, most))))

    return _let(F.sort_array(F.concat(a, F.transform(b, lambda x: x.bitwiseOR(F.lit(1))))), compare)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, sixteen per anchor."""
    return F.array_join(F.transform(fingerprint, lambda anchor: F.lpad(F.hex(anchor), 16, "0")), "")
