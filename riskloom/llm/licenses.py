"""License detection: exact phrase matching for names, and an exact set-similarity join for reworded notices.

A text block matches a template if it contains enough of the template's distinct tokens close together. The join
follows PPJoin (Xiao et al., 2008): tokens are sorted by ascending corpus frequency, and length, prefix and positional
filters prune pairs that cannot reach the threshold, with no false negatives. Each candidate block is then verified
with a sliding window of roughly the template's length, so that scattered tokens do not produce a match.
Only built-in DataFrame functions are used, and the texts are read once and never shuffled.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from riskloom.functions.evaluation import with_pushdown_barrier
from riskloom.llm.frames import ascii_lower, typed_lit, let, with_struct_fields
from riskloom.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from riskloom.session import checkpoint_to_parquet

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A mid-sentence newline is treated as line wrapping and does not end the block, unless a blank line follows.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*+\n))"
_INDEX_SCHEMA = """array<struct<token: string, template_place: int, template: int, label: string,
    template_tokens: array<string>, needed: int>>"""


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the starting word index and label of every exact phrase match, sorted by position."""

    def find_phrase(phrase_tokens: list[str], label: str) -> Column:
        def match_at(word: Column, position: Column) -> Column:
            is_match = (word == phrase_tokens[0]) & (
                F.slice(words, position + 1, len(phrase_tokens)) == lit(phrase_tokens)
            )
            return when(
                is_match,
                struct(position.cast("long").alias("word"), lit(label).alias("label")),
            )

        return when(
            array_contains(words, phrase_tokens[0]),
            array_compact(transform(words, match_at)),
        )

    matches = [
        find_phrase(_tokenize(phrase), label)
        for phrase, label in phrases.items()
        if _tokenize(phrase)
    ]
    empty_array = array().cast("array<struct<word: long, label: string>>")
    return sort_array(flatten(array_compact(array(empty_array, *matches))))


def _summarize_docs(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: Sequence[str]
) -> DataFrame:
    """Reduce each row to what downstream steps need: its mentions, word count and template tokens per block.

    ``sequences`` keeps template tokens in position, with null for other tokens; ``blocks`` holds the distinct ones.
    """

    def mask_non_template_tokens(block: Column) -> Column:
        return transform(block, lambda word: when(word.isin(*vocabulary), word))

    def summarize(blocks: Column) -> Column:
        return struct(
            let(flatten(blocks), lambda words: _find_mentions(words, phrases)).alias(
                "mentions"
            ),
            aggregate(
                blocks, lit(0).cast("long"), lambda acc, block: acc + F.size(block)
            ).alias("n_words"),
            transform(blocks, mask_non_template_tokens).alias("sequences"),
        )

    lowered = ascii_lower(coalesce(col("text"), lit("")))
    blocks = transform(
        split(lowered, _BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(_WORD_PATTERN), 0),
    )
    summaries = with_struct_fields(
        docs.select("doc_id", "text"), let(blocks, summarize)
    ).drop("text")
    summaries = summaries.withColumn(
        "blocks", transform("sequences", lambda s: array_compact(array_distinct(s)))
    )
    # Checkpoint to make the generated row ids stable; they distinguish rows with a duplicate or null doc_id.
    return checkpoint_to_parquet(
        summaries.withColumn("row", monotonically_increasing_id()), "outlines"
    )


def _min_overlap(num_tokens: int, threshold: float) -> int:
    return math.ceil(Fraction(str(threshold)) * num_tokens)


def containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Join each row of ``blocks`` to every template whose containment in its distinct ``tokens`` meets ``threshold``.

    Replaces ``tokens`` with ``template`` (its index), ``label``, the ``shared`` tokens and ``containment``, the fraction
    of template tokens matched. Only one count per template token is collected, and only the templates are broadcast.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    token_sets = [set(_tokenize(text)) for _, text in templates]
    vocabulary = sorted(set().union(*token_sets))
    occurrences = blocks.select(explode("tokens").alias("token")).where(
        col("token").isin(*vocabulary)
    )
    frequency = dict(occurrences.groupBy("token").count().collect())
    rarest_first = sorted(vocabulary, key=lambda token: frequency.get(token, 0))

    index = []
    for template_id, ((label, _), token_set) in enumerate(zip(templates, token_sets)):
        sorted_tokens = [token for token in rarest_first if token in token_set]
        required_overlap = _min_overlap(len(sorted_tokens), threshold)
        entry = {
            "template": template_id,
            "label": label,
            "template_tokens": sorted_tokens,
            "needed": required_overlap,
        }
        prefix = sorted_tokens[: len(sorted_tokens) - required_overlap + 1]
        index += [
            {**entry, "token": token, "template_place": position}
            for position, token in enumerate(prefix)
        ]
    min_required_overlap = min((entry["needed"] for entry in index), default=1)
    prefixes = blocks.sparkSession.range(1).select(
        inline(typed_lit(index, _INDEX_SCHEMA))
    )

    block_size = F.size("tokens")
    template_size = F.size("template_tokens")
    required_overlap = col("needed")
    positional_filter = (
        least(block_size - col("place"), template_size - col("template_place"))
        >= required_overlap
    )
    return (
        blocks.where(block_size >= min_required_overlap)
        .withColumn(
            "tokens",
            explode(
                array(
                    array_intersect(typed_lit(rarest_first, "array<string>"), "tokens")
                )
            ),
        )
        .where(block_size >= min_required_overlap)
        .select(
            "*",
            posexplode(
                F.slice("tokens", 1, block_size - min_required_overlap + 1)
            ).alias("place", "token"),
        )
        .join(broadcast(prefixes), "token")
        .where((block_size >= required_overlap) & positional_filter)
        .withColumn("shared", array_intersect("template_tokens", "tokens"))
        # Keep each pair only at its first shared token, which deduplicates without a shuffle.
        .where(
            (F.size("shared") >= required_overlap) & (get("shared", 0) == col("token"))
        )
        .withColumn("containment", F.size("shared") / template_size)
        .drop("tokens", "place", "token", "template_place", "template_tokens", "needed")
    )


def _verify_window_containment(
    pairs: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Rescore and filter candidate pairs by the best window of ``sequence``, sized 25% longer than the template."""
    sizes = [
        (len(words), len(set(words)))
        for words in (_tokenize(text) for _, text in templates)
    ]
    limits = [
        {"window": n + n // 4, "size": size, "needed": _min_overlap(size, threshold)}
        for n, size in sizes
    ]
    limit = typed_lit(limits, "array<struct<window: int, size: int, needed: int>>")[
        col("template")
    ]

    def window_overlap_at(word: Column, position: Column) -> Column:
        overlap = array_intersect(
            "shared", F.slice("sequence", position + 1, col("limit.window"))
        )
        return when(
            array_contains("shared", word),
            struct(F.size(overlap), overlap.alias("shared")),
        )

    return (
        pairs.withColumn("limit", with_pushdown_barrier(limit))
        .withColumn(
            "shared",
            with_pushdown_barrier(
                array_max(transform("sequence", window_overlap_at))["shared"]
            ),
        )
        .where(F.size("shared") >= col("limit.needed"))
        .withColumn("containment", F.size("shared") / col("limit.size"))
    )


def _select_best_matches(matches: Column) -> Column:
    """Drop matches dominated by another match in the block, such as the GPL match within an LGPL notice."""

    def dominates(other: Column, match: Column) -> Column:
        covers = (F.size(array_except(match.shared, other.shared)) == 0) & (
            other.containment >= match.containment
        )
        return covers & (
            (F.size(other.shared) > F.size(match.shared))
            | (other.containment > match.containment)
        )

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: dominates(other, match))
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions``, ``notices``, ``labels`` and ``score`` for every row.

    ASCII letters are lowercased. Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0.
    A block ends at a blank line or after a line that ends a sentence. ``mentions`` holds the ``word`` index and
    ``label`` of each phrase match. ``notices`` holds the ``block`` and ``template`` indices, ``label`` and
    ``containment`` of every pair that meets the threshold within one window. ``labels`` combines the labels of the
    mentions and of each block's best matches, including ties. ``score`` is 1 if there is a mention, otherwise the
    highest containment, or 0 if nothing matches.

    Null text is treated as empty and has no matches. Ids are only passed through, so duplicate rows and rows with a
    null id are all returned. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    summaries = _summarize_docs(
        docs,
        phrases,
        sorted({word for _, text in templates for word in _tokenize(text)}),
    )
    blocks = summaries.select(
        "row", "sequences", posexplode("blocks").alias("block", "tokens")
    )
    blocks = blocks.withColumn("sequence", get("sequences", "block")).drop("sequences")
    matches_by_row = (
        _verify_window_containment(
            containment_join(blocks, templates, threshold), templates, threshold
        )
        .groupBy("row", "block")
        .agg(
            collect_list(
                struct("block", "template", "label", "containment", "shared")
            ).alias("in_block")
        )
        .groupBy("row")
        .agg(
            flatten(collect_list("in_block")).alias("matches"),
            flatten(collect_set(_select_best_matches(col("in_block"))["label"])).alias(
                "readings"
            ),
        )
    )
    notices = transform(
        sort_array(coalesce("matches", array())),
        lambda match: match.dropFields("shared"),
    )
    score = greatest(
        array_max("matches.containment"), (F.size("mentions") > 0).cast("double")
    )
    return summaries.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        notices.alias("notices"),
        sort_array(array_union("mentions.label", coalesce("readings", array()))).alias(
            "labels"
        ),
        score.alias("score"),
    )
