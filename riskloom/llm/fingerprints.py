"""Bottom-k sketches of a text's word shingles (Broder, 1997), built from column functions alone.

A sketch is the ascending array of the ``k`` least distinct shingle hashes: a uniform sample that is drawn
the same way from every text. Sketches of parts therefore merge into the sketch of their union, and two
sketches estimate how much their texts share. While a text has fewer than ``k`` shingles, all is exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    reverse,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom.llm.frames import let
from riskloom.operators.versions import first_rows

_MAX_HASH = 2**63 - 1


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)


@dataclass(frozen=True)
class BottomKSketcher:
    """Sketches of ``k`` hashes over shingles of ``shingle_words`` lower-cased words."""

    k: int = 64
    shingle_words: int = 5

    def sketch(self, text: Column) -> Column:
        """The sketch of a whole text. A shorter text than a shingle is one shingle; a null or blank one has none."""
        return self._least(let(_words(text), self._shingle_hashes))

    def seam(self, before: Column, after: Column) -> Column:
        """The sketch of the shingles that span the cut between two parts, each at least a shingle long.

        Merged with the sketches of the parts, it gives exactly that of the text that white space joins them to.
        """
        reach = self.shingle_words - 1
        words = concat(
            reverse(F.slice(reverse(_words(before)), 1, reach)),
            F.slice(_words(after), 1, reach),
        )
        return self._least(let(words, self._shingle_hashes))

    def merge(self, *sketches: Column) -> Column:
        """The sketch of the union of the sketched shingles; order and repeats do not matter."""
        return self._least(concat(*sketches))

    def merge_by(
        self, rows: DataFrame, keys: Sequence[str], sketch: str = "sketch"
    ) -> DataFrame:
        """One merged sketch per key; null keys form a group, and null sketches add nothing.

        However many parts a key has, each task passes on at most ``k`` of its hashes.
        """
        hashes = rows.select(
            struct(*keys).alias("key"), explode_outer(sketch).alias("hash")
        ).distinct()
        least = first_rows(hashes, ["key"], [asc_nulls_last("hash")], self.k, "place")
        return (
            least.groupBy("key")
            .agg(sort_array(collect_list("hash")).alias(sketch))
            .select("key.*", sketch)
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """The estimated number of distinct shingles, with a relative standard error of ``1 / sqrt(k - 2)``."""
        estimate = (self.k - 1) * float(_MAX_HASH) / self._horizon(sketch)
        return when(size(sketch) < self.k, size(sketch).cast("double")).otherwise(
            estimate
        )

    def resemblance(self, one: Column, other: Column) -> Column:
        """The estimated share of both texts' shingles that they have in common; 1 if both are empty."""
        sampled = self._sampled(
            array_union(one, other), F.least(self._horizon(one), self._horizon(other))
        )
        return coalesce(
            try_divide(size(array_intersect(one, other)), sampled), lit(1.0)
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """The estimated share of the part's shingles that the whole has too; 1 if the part is empty.

        It is null if the part is so much smaller that none of its shingles falls into the whole's sample.
        """
        share = try_divide(
            size(array_intersect(part, whole)),
            self._sampled(part, self._horizon(whole)),
        )
        return when(size(part) == 0, 1.0).otherwise(share)

    def _shingle_hashes(self, words: Column) -> Column:
        count = greatest(size(words) - self.shingle_words + 1, lit(1))
        return transform(
            F.slice(words, 1, count),
            lambda _, place: shiftrightunsigned(
                xxhash64(F.slice(words, place + 1, self.shingle_words)), 1
            ),
        )

    def _least(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)

    def _horizon(self, sketch: Column) -> Column:
        """The hash up to which a sketch lists all of its text's shingles."""
        return coalesce(get(sketch, self.k - 1), lit(_MAX_HASH))

    def _sampled(self, hashes: Column, horizon: Column) -> Column:
        return let(
            horizon, lambda limit: size(F.filter(hashes, lambda value: value <= limit))
        )


def to_hex(sketch: Column) -> Column:
    """A sketch as text, with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def from_hex(fingerprint: Column) -> Column:
    """The sketch that ``to_hex`` wrote."""
    digits = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(digits, lambda value: conv(value, 16, 10).cast("long"))


def with_sketch(
    docs: DataFrame,
    method: BottomKSketcher = BottomKSketcher(),
    text: str = "text",
    sketch: str = "sketch",
) -> DataFrame:
    """Add the sketch of a text column, replacing any column of that name.

    Each row is sketched alone and whole, so repeated rows and equal texts get equal sketches, whatever their length.
    A null or blank text gets the empty sketch, and an empty table stays empty.
    """
    return docs.withColumn(sketch, method.sketch(col(text)))
