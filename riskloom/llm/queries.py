"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from riskloom.llm.collocations import mine_collocations
from riskloom.llm.decontamination import with_benchmark_matches
from riskloom.llm.divergence import audit_sources
from riskloom.llm.html_extraction import extract_main_text
from riskloom.llm.language_id import fit_language_model, with_language
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.page_audit import audit_pages
from riskloom.llm.pieces import PieceModel, with_piece_ids
from riskloom.llm.quality import fit_quality_model, learn_abusive_words, with_quality
from riskloom.llm.simhash import as_hex, near_duplicate_groups
from riskloom.llm.span_dedup import remove_repeated_spans
from riskloom.llm.url_filter import ALLOW, BLOCK, HostReputation, UrlRule, classify_urls
from riskloom.llm.vector_search import VectorIndex, quantize_vector

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, such as ``documents``, ``labels``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents excluded from training to measure accuracy."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language identification on two thirds of the documents, then label every document and its passages."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    return with_language(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", as_hex(col("fingerprint")))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed spans."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_chars = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.withColumns(
        {"removed_chars": removed_chars, "has_repeats": col("n_removed") > 0}
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: how many words match, and which items they come from.

    A null item id is treated as the empty string in both the item count and the digest.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_with_matches = with_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    )
    item_ids = array_sort(
        array_distinct(
            transform("matches.item_id", lambda item_id: coalesce(item_id, lit("")))
        )
    )
    return docs_with_matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0))
        .cast("long")
        .alias("longest_match"),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    encoded = with_piece_ids(
        read_table(spark, data_dir, "documents"),
        PieceModel.load(model_file),
        verify=True,
    )
    n_tokens = coalesce(array_size("ids"), lit(0)).cast("long")
    return encoded.select("doc_id", "ids", n_tokens.alias("n_tokens"), "round_trip")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation estimated from the crawled pages."""
    pages = read_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages.select("page_id", "url"),
        HostReputation.fit(audit_pages(pages)),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document mentions or quotes, and their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        "notices",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and set ``keep`` for those that score well and are not abusive.

    Only the toxic flags in ``labels`` are used, to learn abusive words. The quality scorer is trained without
    manual labels. Both 0.5 thresholds are inclusive, so a score of exactly 0.5 passes.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs,
        abusive_words=learn_abusive_words(docs, read_table(spark, data_dir, "labels")),
    )
    keep = ((col("quality_score") >= 0.5) & (col("abuse_score") <= 0.5)).alias("keep")
    return with_quality(docs, model).select(
        "doc_id", "quality_score", keep, "weak_label", "abuse_score", "objections"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary divergence between sources in the same language, and each source's overrepresented terms."""
    return audit_sources(
        read_table(spark, data_dir, "documents"), min_documents=3, top_terms=200
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Run an exact top-``k`` inner product search over all embeddings for each id divisible by ``every``.

    Components are first quantized in steps of 1/256, so scores are integers and ties are exact.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 256).alias("embedding")
    )
    return VectorIndex.build(vectors).search(
        vectors.where(col("vec_id") % every == 0), k
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return mine_collocations(
        read_table(spark, data_dir, "documents"), min_count=30, max_words=4, top=2000
    )


JOBS = (
    page_texts,
    url_verdicts,
    document_languages,
    document_quality,
    document_licenses,
    near_duplicates,
    deduplicated_passages,
    benchmark_overlap,
    encoded_documents,
    source_divergence,
    nearest_vectors,
    phrase_collocations,
)
