"""Test the corpus pipeline on synthetic documents with injected defects."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from corpus_pipeline import STAGES, run
from riskloom.llm.pieces import PieceModel, with_decoded_text
from riskloom.llm.queries import read_table
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    prose,
)
from tests.support import create_df, values

QUESTION = prose(2, 500)
PASSAGE = prose(7, 501)
ESSAY = prose(300, 502)
CLEAN_SAMPLES = [
    (prose(6, seed, language), language) for language in SYLLABLES for seed in range(12)
]


def corpus(spark, rows: list[tuple]):
    records = [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, (text, lang) in rows
    ]
    return create_df(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        records,
    ).coalesce(2)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_df(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder):
    injected_rows = {
        100: ("12345 ???", "aa"),
        101: (None, None),
        102: (ESSAY, None),
        103: (ESSAY.upper(), "aa"),
        104: (f"{ESSAY} Kami.", "aa"),
        105: (f"{prose(8, 503)}\n{PASSAGE}", "aa"),
        106: (f"{PASSAGE}\n{prose(8, 504)}", "aa"),
        107: (PASSAGE, "aa"),
        108: (f"{prose(8, 505)} {QUESTION}", "aa"),
    }
    docs = corpus(spark, [*enumerate(CLEAN_SAMPLES), *injected_rows.items()])
    docs.write.parquet(f"{folder}/documents.parquet")
    encoded_df = run(spark, folder, f"{folder}/out")

    remaining_ids = {*range(len(CLEAN_SAMPLES)), *injected_rows}
    for (name, _), dropped_ids in zip(STAGES, [{100, 101}, {103, 104}, {107}, {108}]):
        stage_df, remaining_ids = (
            read_table(spark, f"{folder}/out", name),
            remaining_ids - dropped_ids,
        )
        assert stage_df.dtypes == docs.dtypes and values(stage_df, "doc_id") == [
            (doc_id,) for doc_id in sorted(remaining_ids)
        ]
    texts = [
        *(text for text, _ in CLEAN_SAMPLES),
        ESSAY,
        injected_rows[105][0],
        prose(8, 504),
    ]
    decoded = values(
        with_decoded_text(encoded_df, PieceModel.load()), "doc_id", "decoded", "n_chars"
    )
    assert decoded == [
        (doc_id, text, len(text)) for doc_id, text in zip(sorted(remaining_ids), texts)
    ]


def test_language_stage_keeps_texts_and_logs_when_corpus_is_unlabelled(
    spark, folder, caplog
):
    unlabelled_df = corpus(
        spark, [*enumerate((text, None) for text in (PASSAGE, "Ünï", "123", None))]
    )
    assert values(STAGES[0][1](spark, unlabelled_df, folder), "doc_id") == [(0,), (1,)]
    assert "no document is labelled" in caplog.text


def test_failed_run_resumes_after_last_completed_stage(spark, folder, monkeypatch):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.where("doc_id < 10")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return (
            docs.withColumn("source", raise_error("stopped").cast("string"))
            if len(calls) == 2
            else docs
        )

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [("first", first_stage), ("second", second_stage)]
    )
    corpus(spark, [*enumerate(CLEAN_SAMPLES)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run(spark, folder, f"{folder}/out")
    for _ in range(2):
        assert values(run(spark, folder, f"{folder}/out"), "doc_id") == [
            (doc_id,) for doc_id in range(10)
        ]
    assert calls == ["first", "second", "second"]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 52, 52, 53]),
        ("simhash_near_dedup", [None, 50, 52, 53]),
        *((name, [None, 50, 51, 52, 52, 53]) for name, _ in STAGES[2:]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, folder, name, kept):
    stage = dict(STAGES)[name]
    edge_cases = [
        (None, (prose(3, 50), None)),
        (50, (None, None)),
        (51, ("", "aa")),
        *[(52, (prose(4, 52), "aa"))] * 2,
    ]
    rows = [*enumerate(CLEAN_SAMPLES), *edge_cases, (53, (prose(10_000, 53), "aa"))]
    docs = with_conflicting_columns(
        corpus(spark, rows), "score", "fingerprint", "n_removed", "n_hit", "ids"
    )
    result_df = stage(spark, docs, folder)
    assert_conflicting_columns_preserved(result_df)
    assert [doc_id for (doc_id,) in values(result_df, "doc_id")] == [
        kept[0],
        *range(len(CLEAN_SAMPLES)),
        *kept[1:],
    ]
    assert result_df.dtypes == docs.dtypes or stage is STAGES[-1][1]
    assert values(stage(spark, corpus(spark, []), folder)) == []
