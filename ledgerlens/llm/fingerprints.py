"""Document fingerprints that can be compared between texts of very different length.

Every run of ``shingle`` words is hashed, and every hash below a fixed share of all possible
values is kept. The same hashes are kept wherever they occur, so a fingerprint grows with its text,
the fingerprint of two texts together is the union of theirs, and the share of one fingerprint
found in another estimates the share of one text found in the other: a quoted paragraph is
recognised in a whole book. All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm.common import GAP, let

#: Share of all hashes that are kept.
KEPT_SHARE = 0.25
SHINGLE = 5


def _cutoff(kept_share: float) -> int:
    """Largest of the signed 64-bit hashes that are kept."""
    return int(kept_share * 2**64) - 2**63 - 1


def fingerprint(text: Column, shingle: int = SHINGLE, kept_share: float = KEPT_SHARE) -> Column:
    """The kept hashes of a text as a sorted array of longs, none twice.

    Words are cut at ASCII white space. A text of fewer than ``shingle`` words is one shingle; one
    without words, or null, has an empty fingerprint. If no hash of a text is small enough, its
    smallest one is kept, so that every text with words can be recognised.
    """
    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(shingle)]))

    def kept(found: Column) -> Column:
        return let(F.filter(found, lambda h: h <= F.lit(_cutoff(kept_share))), lambda low: F.when(
            F.size(low) > 0, F.array_sort(F.array_distinct(low))
        ).otherwise(F.array(F.array_min(found))))

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")
    none = F.array().cast("array<bigint>")
    return let(words, lambda w: F.when(F.size(w) > 0, let(hashes(w), kept)).otherwise(none))


def merged(a: Column, b: Column, kept_share: float = KEPT_SHARE) -> Column:
    """The fingerprint of two texts together, from theirs; shingles across the seam are not in it."""
    def trimmed(both: Column) -> Column:  # smallest hashes kept for want of others give way to real ones
        return F.when(F.get(both, F.lit(0)) <= F.lit(_cutoff(kept_share)), F.filter(both, lambda h: h <= F.lit(_cutoff(kept_share)))).otherwise(
            F.slice(both, 1, 1)
        )

    return let(F.array_sort(F.array_union(a, b)), trimmed)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the text behind ``part`` that the text behind ``whole`` holds, 0 to 1.

    Nothing is in an empty text, but an empty text is in every text.
    """
    shared = F.size(F.array_intersect(part, whole))
    return F.when(F.size(part) == 0, 1.0).otherwise(shared / F.size(part))


def likeness(a: Column, b: Column) -> Column:
    """Containment of the smaller fingerprint in the larger one; 1 for two empty texts, 0 if just one is empty."""
    sizes = F.least(F.size(a), F.size(b))
    return F.when(sizes > 0, F.size(F.array_intersect(a, b)) / sizes).otherwise(
        (F.size(a) == F.size(b)).cast("double")
    )
