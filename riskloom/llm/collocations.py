"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
)

from riskloom.llm.frames import top_n_per_key
from riskloom.llm.phrase_counts import SIEVE_BYTES, TRIGGER_PERIOD, ChunkDictionary
from riskloom.operators.lookup import lookup
from riskloom.session import checkpoint_to_parquet

SCORE_SCALE = 10**6

_PHRASE_KEYS = ("lang", "phrase")


def _widen_count(col_name: str) -> Column:
    """Cast a count column to decimal so that multiplication does not overflow."""
    return col(col_name).cast("decimal(20,0)")


def _subphrase(start: Column | int, length: Column | int) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _drop_subsumed_phrases(
    candidates_df: DataFrame, max_words: int, subsumption_percent: int
) -> DataFrame:
    """Drop candidates contained in a longer candidate that occurs at least ``subsumption_percent`` percent as often."""
    num_words = size("words")
    subphrases = [
        when(
            (num_words > length) & (num_words >= start + length - 1),
            _subphrase(start, length),
        )
        for length in range(2, max_words)
        for start in range(1, max_words - length + 2)
    ]
    superphrase_counts_df = (
        candidates_df.select(
            "lang",
            explode(array(*subphrases).cast("array<string>")).alias("phrase"),
            "a",
        )
        .dropna()
        .groupBy(*_PHRASE_KEYS)
        .agg(F.max("a").alias("longer"))
    )
    not_subsumed = col("longer").isNull() | (
        100 * _widen_count("longer") < subsumption_percent * _widen_count("a")
    )
    return (
        candidates_df.join(superphrase_counts_df, [*_PHRASE_KEYS], "left")
        .where(not_subsumed)
        .drop("longer")
    )


def _score_weakest_splits(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return each candidate's lowest split ``score`` and the counts, ``l`` and ``r``, of that split's two parts."""
    split_pos = col("cut")
    return (
        candidates_df.withColumn("cut", explode(sequence(lit(1), size("words") - 1)))
        .withColumns(
            {
                "left": _subphrase(lit(1), split_pos),
                "right": _subphrase(split_pos + 1, size("words")),
            }
        )
        .transform(lookup, counts_df.toDF("lang", "left", "l"), ["lang", "left"])
        .transform(lookup, counts_df.toDF("lang", "right", "r"), ["lang", "right"])
        .withColumn(
            "score",
            call_function(
                "div",
                2 * SCORE_SCALE * _widen_count("a"),
                _widen_count("l") + _widen_count("r"),
            ),
        )
        .groupBy(*_PHRASE_KEYS, "a")
        .agg(F.min(struct("score", "cut", "l", "r")).alias("weakest"))
        .select(*_PHRASE_KEYS, "a", "weakest.*")
    )


def mine_collocations(
    docs_df: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
    top: int = 2000,
    trigger_period: int = TRIGGER_PERIOD,
    sieve_bytes: int = SIEVE_BYTES,
) -> DataFrame:
    """Return the ``top`` collocations per language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times. ``a`` is its count, including
    overlapping occurrences, and ``n`` is the total word count of its language. Each split into parts with counts ``l``
    and ``r`` is scored by the Dice coefficient, ``2a / (l + r)``, in integer millionths. The lowest-scoring split is
    used, with ties going to the first. A candidate is dropped if it is contained in a longer one that occurs at least
    ``subsumption_percent`` percent as often. Phrases are ranked by descending score, then descending count, then
    UTF-8 byte order.

    A null ``lang`` is treated as ``und``, and a null or empty ``text`` has no words. Texts are not truncated and rows
    are not deduplicated. Empty input gives empty output, and other columns are ignored. ``trigger_period`` and
    ``sieve_bytes`` only affect performance.
    """
    docs_df = docs_df.select(coalesce("lang", lit("und")).alias("lang"), "text")
    dictionary = ChunkDictionary.parse(docs_df, max_words, trigger_period)
    counts_df = checkpoint_to_parquet(
        dictionary.frequent(min_count, sieve_bytes), "phrases"
    )
    phrases_df = counts_df.withColumnRenamed("count", "a").withColumn(
        "words", split("phrase", " ")
    )
    scored_df = _score_weakest_splits(
        _drop_subsumed_phrases(
            phrases_df.where(size("words") > 1), max_words, subsumption_percent
        ),
        counts_df,
    )
    top_df = top_n_per_key(
        scored_df,
        ["lang"],
        [desc("score"), desc("a"), asc("phrase")],
        top,
        spread_by="phrase",
    )
    return lookup(top_df, dictionary.sizes(), ["lang"]).select(
        "lang",
        col("rank").cast("long"),
        "phrase",
        "a",
        "l",
        "r",
        col("words").alias("n"),
        "score",
    )
