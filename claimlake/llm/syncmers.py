"""Document fingerprints from closed syncmers, in DataFrame functions only.

A text is read as a sequence of units of a few characters. A unit ends at white space, after certain letters and digits,
and after each character of scripts that put no spaces between words. Texts with and without spaces, short and long, are
treated alike, and where a unit ends depends on the characters beside it alone.

A run of K units is chosen as an anchor if, of the units in it, the one with the smallest hash is the first or the last.
The choice depends on those K units alone, so a passage keeps its anchors wherever it stands, and an edit changes only the
anchors that touch it. Texts are compared by the anchors that stand in the same order in both.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.session import computed_once

K = 3
# A frequent letter of the Latin, Cyrillic, Greek and Arabic scripts each and a digit, after which a unit ends.
ENDING = "aeoAEOаеоαεοا05"
# Thai and Lao, Burmese, Khmer, and all from the Chinese radicals on: East Asian scripts, emoji and rare characters.
ALONE = r"฀-໿က-႟ក-៿⺀-\x{10FFFF}"
UNIT_END = rf"\s+|(?<=[{ENDING}{ALONE}])"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body reads it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column) -> Column:
    """The 32-bit hash of each chosen run of units, in order of appearance.

    A text with fewer than K units is one run. Null, empty and blank texts have no anchors.
    """
    units = F.filter(F.split(text, UNIT_END), lambda u: u != "")

    def chosen(h: Column) -> Column:
        edge = lambda i: F.least(F.get(h, i), F.get(h, i + (K - 1)))
        smallest_at_edge = lambda i: reduce(and_, [edge(i) <= F.get(h, i + j) for j in range(1, K - 1)])
        places = F.filter(F.sequence(F.lit(0), F.size(h) - K), smallest_at_edge)
        runs = F.transform(places, lambda i: F.hash(*[F.get(h, i + j) for j in range(K)]))
        whole = F.array(F.hash(h))
        return F.when(F.size(h) >= K, runs).when(F.size(h) > 0, whole).otherwise(F.slice(whole, 1, 0))

    return let(F.transform(F.coalesce(units, F.array().cast("array<string>")), lambda u: F.xxhash64(u)), chosen)


def with_fingerprint(docs: DataFrame, text_col: str, column: str) -> DataFrame:
    """Add the fingerprint of a text column: its distinct anchors in order of first appearance.

    Equal texts have equal fingerprints; those of null, empty and blank texts are empty. A column of that name is replaced.
    """
    kept = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c != column or c == text_col])
    found = computed_once(kept, _new_fingerprint=F.array_distinct(anchors(F.col(f"`{text_col}`"))))
    return found.drop(column).withColumnRenamed("_new_fingerprint", column)


def likeness(a: Column, b: Column) -> Column:
    """The part of two fingerprints that they share in the same order, from 0 to 1; two empty ones are alike.

    Of the anchors that both have, one counts if the one before it is the same in both. A passage that moved thus counts
    but for its ends, while single anchors scattered over two texts do not.
    """

    def steps(shared: Column) -> Column:
        before = lambda i: F.coalesce(F.get(shared, i - 1), F.lit(0)).cast("long").bitwiseAND(0xFFFFFFFF)
        return F.transform(shared, lambda x, i: F.shiftleft(x.cast("long"), 32) + before(i))

    both = F.size(a) + F.size(b)
    same = F.array_intersect(let(F.array_intersect(a, b), steps), let(F.array_intersect(b, a), steps))
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(same) / both)
