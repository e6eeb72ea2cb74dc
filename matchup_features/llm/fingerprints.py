"""Document fingerprints: the `SKETCH_SIZE` smallest hashes of a text's word shingles.

Sketches of parts merge into the sketch of the whole. Two sketches estimate how alike their documents are,
how much of one lies in the other, and how many distinct shingles there are. All functions are column
expressions, so they run inside Spark without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 64
_SPACES = r"[\x20\x09-\x0D]+"


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE) -> Column:
    """Ascending array of the smallest distinct shingle hashes.

    Words are runs of characters other than ASCII white space, unchanged. A text with fewer words than a
    shingle is one shingle; a NULL text or one without words has an empty sketch.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACES), "")

    def shingles(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - shingle_words + 1, F.lit(1))
        found = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(hashes, i, shingle_words)))
        return F.when(F.size(hashes) > 0, found).otherwise(F.array().cast("array<bigint>"))

    # The one-element array binds the word hashes once, so they aren't computed anew for every shingle.
    once = F.array(F.transform(words, lambda w: F.xxhash64(w)))
    return _smallest(F.element_at(F.transform(once, shingles), 1), size)


def merged(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of two parts together."""
    return _smallest(F.concat(left, right), size)


def resemblance(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of shingles that both texts have among those that either has; 1 if neither has any."""
    together = merged(left, right, size)
    both = F.size(F.array_intersect(F.array_intersect(left, right), together))
    return F.when(F.size(together) == 0, F.lit(1.0)).otherwise(F.try_divide(both, F.size(together)))


def distinct_shingles(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    reached = (F.element_at(hashes, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(hashes) < size, F.size(hashes).cast("double")).otherwise(F.try_divide(F.lit(size - 1.0), reached))


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of `part`'s shingles that `whole` has too; 1 if `part` has none."""
    common = resemblance(part, whole, size) * distinct_shingles(merged(part, whole, size), size)
    share = F.least(F.lit(1.0), F.try_divide(common, distinct_shingles(part, size)))
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(share)


def as_text(hashes: Column) -> Column:
    """The sketch as text: 16 hexadecimal digits per hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
