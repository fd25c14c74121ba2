"""Heuristic spam labels for unlabelled crawled pages. Uses only built-in DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    count,
    exists,
    flatten,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.numbers import is_true
from riskloom.llm.frames import let, with_struct_fields
from riskloom.llm.urls import url_host
from riskloom.operators.lookup import lookup
from riskloom.session import checkpoint_to_parquet

# Keywords typical of gambling, pharmaceutical, loan and adult spam.
SPAM_WORDS = tuple(
    "adult bets betting casino cialis escort jackpot payday pills poker porn spam viagra xxx".split()
)

_NON_RENDERED_PATTERN = (
    r"(?s)<(script|style)\b.*?(?:</\1[^<>]*+>?|\z)|<!--.*?(?:-->|\z)"
)
_BLOCK_TAGS = "p|div|li|ul|ol|td|tr|h[1-6]|br|nav|header|footer|aside|article|section|main|form|title"
_LINK_PATTERN = r"(?s)<a\s[^<>]*+>(.*?)(?=</?a[\s>]|\z)"
_PAGE_KEYS = ("host", "page")


def _words(markup: Column) -> Column:
    return regexp_extract_all(
        regexp_replace(markup, r"<[^<>]*+>?", " "), lit(r"\p{L}+"), 0
    )


def _summarize_page(html: Column, spam_words: Sequence[str]) -> Column:
    """Return a repetition flag for the page, plus the hash, word counts and spam words of each distinct text block."""

    def tokenize_block(markup: Column) -> Column:
        anchor_words = _words(
            array_join(regexp_extract_all(markup, lit(_LINK_PATTERN), 1), " ")
        )
        return struct(_words(markup).alias("words"), size(anchor_words).alias("linked"))

    def summarize_block(block: Column) -> Column:
        spam_matches = F.filter(block.words, lambda word: word.isin(*spam_words)).alias(
            "spam"
        )
        word_counts = size(block.words).alias("words"), block.linked.alias("linked")
        return struct(xxhash64(block.words).alias("block"), *word_counts, spam_matches)

    def has_low_lexical_diversity(words: Column) -> Column:
        return size(array_distinct(words)) < sqrt(size(words)) / 2

    def build_summary(blocks: Column) -> Column:
        is_repetitive = let(flatten(blocks["words"]), has_low_lexical_diversity)
        non_empty_blocks = F.filter(blocks, lambda block: size(block.words) > 0)
        return struct(
            is_repetitive.alias("repeats"),
            array_distinct(transform(non_empty_blocks, summarize_block)).alias(
                "blocks"
            ),
        )

    html_blocks = split(
        regexp_replace(lower(html), _NON_RENDERED_PATTERN, " "),
        rf"</?(?:{_BLOCK_TAGS})\b[^<>]*+>?",
    )
    return let(transform(html_blocks, tokenize_block), build_summary)


def _count_non_boilerplate_words(summaries: DataFrame) -> DataFrame:
    """Count words per distinct page, excluding blocks repeated on more than half of the host's pages."""
    pages = summaries.select(*_PAGE_KEYS, "blocks").distinct()
    blocks = pages.select(*_PAGE_KEYS, inline("blocks"))
    repeated_blocks = blocks.groupBy("host", "block").count().where("count > 1")
    boilerplate_candidates = lookup(
        repeated_blocks, pages.groupBy("host").agg(count("*").alias("pages")), ["host"]
    )
    content_blocks = lookup(
        blocks,
        boilerplate_candidates.where("2 * count > pages"),
        ["host", "block"],
        "left_anti",
    )
    sums = [F.sum(name).alias(name) for name in ("words", "linked")]
    return content_blocks.groupBy(*_PAGE_KEYS).agg(
        *sums, flatten(collect_list("spam")).alias("spam")
    )


def audit_pages(pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS) -> DataFrame:
    """Return the ``url``, triggered spam signals (``signs``) and ``bad`` flag for every row of ``pages(url, html)``.

    Host boilerplate such as menus and footers is not evidence of spam, so it is excluded from the word counts. Any one
    signal marks a page as bad: individual labels are noisy, but reputation scoring needs only their rate. Null HTML
    gets a null label, and empty HTML triggers ``no_text``. Pages are never truncated, duplicate rows are all returned,
    other columns are ignored, and empty input gives empty output.
    """
    host = url_host(col("url").cast("string"))
    keyed_pages = pages.select(
        "url", "html", host.alias("host"), xxhash64("html").alias("page")
    )
    summaries = checkpoint_to_parquet(
        with_struct_fields(keyed_pages, _summarize_page(col("html"), spam_words)).drop(
            "html"
        ),
        "outlines",
    )

    word_count = col("words")
    spam_count = size("spam")
    signals = {
        "no_text": word_count.isNull(),
        "repetition": col("repeats"),
        "link_farm": (word_count >= 50) & (col("linked") >= 0.8 * word_count),
        "keyword_stuffing": (spam_count >= 0.1 * word_count)
        | (spam_count >= 0.01 * word_count) & (size(array_distinct("spam")) >= 3),
        "spam_name": exists(_words(col("host")), lambda word: word.isin(*spam_words)),
    }
    triggered = array_compact(
        array(*(when(is_true(condition), name) for name, condition in signals.items()))
    )
    audited = lookup(
        summaries, _count_non_boilerplate_words(summaries), _PAGE_KEYS
    ).withColumn("signs", when(isnotnull("blocks"), triggered))
    return audited.select("url", "signs", (array_size("signs") > 0).alias("bad"))
