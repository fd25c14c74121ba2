"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = {
    "aa": "ka ki ko mi mo na no sa shi ta tsu ya".split(),
    "bb": "brz cz dzi grz ość prz szcz wie ych ów ął że".split(),
    "cc": "eau oir ent que ille eux tion ais é è ç les".split(),
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """row key _key _record _row_key _table_key _identity _seen_before count bucket shard node rank leader
    document span first draw votes token tokens place block name layout hash""".split()


def words(count: int, seed: int, language: str = "aa") -> list[str]:
    rng = random.Random(f"{language}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def prose(num_sentences: int, seed: int, language: str = "aa", length: int = 9) -> str:
    """Generate sentences of ``length`` words each."""
    tokens = words(num_sentences * length, seed, language)
    return " ".join(
        " ".join(tokens[i : i + length]).capitalize() + "."
        for i in range(0, len(tokens), length)
    )


def documents(spark: SparkSession, rows: Sequence) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text)`` pairs, or from texts using their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_df(spark, "doc_id bigint, text string", pairs).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with internal or output columns. Each holds its own name as its value."""
    return df.withColumns(
        {name: lit(name) for name in (*INTERNAL_COLUMN_NAMES, "a.b", *extra_names)}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    assert (
        table.num_rows
        and len({name.lower() for name in table.column_names}) == table.num_columns
    )
    assert all(
        set(table[name].to_pylist()) == {name}
        for name in (*INTERNAL_COLUMN_NAMES, "a.b")
    )
