"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed
to Parquet and read back, so losing an executor only recomputes the current stage. All stages process texts of
any length without truncation, pass extra columns through, and return an empty table for empty input.
"""

import logging
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit, struct, when

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.language_id import fit_language_model, filter_by_language
from riskloom.llm.pieces import PieceModel, with_piece_ids
from riskloom.llm.queries import is_held_out, read_table
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.span_dedup import remove_repeated_spans
from riskloom.session import resolve_output_dir
from riskloom.sources.filesystem import AtomicFolder

log = logging.getLogger(__name__)

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents with no dominant language.

    Null texts and texts with no letters are dropped. A missing ``lang`` does not cause a document to be dropped.
    If no document outside the held-out third is labelled, a warning is logged and every text containing a letter
    is kept. Duplicate rows are either all kept or all dropped.
    """
    model = fit_language_model(docs.where(~is_held_out()))
    if not model.languages:
        log.warning(
            "no document is labelled with a language, so none is dropped for its language"
        )
        return docs.where(col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near-duplicate documents and duplicate rows, keeping the lowest id in each cluster.

    Null and blank texts share a fingerprint, so only one of them is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each repeated passage.

    ``n_chars`` is recomputed for shortened documents, and documents whose entire text is removed are dropped.
    All other rows, including null or empty texts and duplicate rows, are unchanged.
    """
    deduped_df = remove_repeated_spans(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped_df.where(is_unchanged | (col("text") != ""))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark or contain a shorter benchmark item in full.

    Null and empty texts never match and are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece token ``ids`` and the token count ``n_tokens``.

    Existing columns with those names are overwritten. Null text yields null ids, and duplicate rows are each encoded.
    """
    encoded_df = with_piece_ids(docs, PieceModel.load()).drop("text")
    return encoded_df.withColumn(
        "n_tokens", coalesce(array_size("ids"), lit(0)).cast("long")
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("sentencepiece_encoding", encode),
]


def _load_or_build_stage(
    spark: SparkSession,
    output_dir: str,
    stage_name: str,
    build_fn: Callable[[], DataFrame],
) -> DataFrame:
    """Load a stage's checkpoint, building it if needed. Partial output from interrupted attempts is ignored, not deleted."""
    checkpoint_folder = AtomicFolder(spark, output_dir)
    for attempt in count(1):
        table_name = stage_name if attempt == 1 else f"{stage_name}-{attempt}"
        if not checkpoint_folder.has(f"{table_name}.parquet"):
            build_fn().write.option(_MARK_SUCCESS, True).parquet(
                f"{output_dir}/{table_name}.parquet"
            )
            break
        if checkpoint_folder.has(f"{table_name}.parquet/_SUCCESS"):
            break
    return read_table(spark, output_dir, table_name)


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage under ``output``.

    Rerunning with the same ``output`` resumes after the last completed stage, so use a new directory for different input.
    """
    output_dir = resolve_output_dir(spark, "corpus_pipeline", output)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = _load_or_build_stage(
            spark, output_dir, stage_name, partial(stage_fn, spark, docs, sf_dir)
        )
    return docs
