"""Test streaming Viterbi tokenization against exhaustive search and the SentencePiece library."""

import os
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from riskloom.llm.merges import PairCompatibilityCache
from riskloom.llm.pieces import (
    DEFAULT_MODEL,
    PieceModel,
    with_decoded_text,
    with_piece_ids,
)
from riskloom.llm.queries import encoded_documents, read_table
from riskloom.llm.viterbi import StreamingViterbi, build_piece_matcher
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    prose,
)
from tests.support import create_df, values

EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces ",
    "\n\t\x00",
    "<s> <0x41> <unk>",
    "▁ literal",
    "😀🧬 𒀀 ﬁ",
    "漢字かな" * 5,
    " " * 100,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("ab", max_size=5), max_size=8),
)
def test_segmentation_is_optimal_for_any_chunking(extra_scores, chunks):
    scores = {"a": -4, "b": -5, **extra_scores}
    pieces, text = list(scores), "".join(chunks)
    viterbi = StreamingViterbi(
        build_piece_matcher(
            (piece, scores[piece], n) for n, piece in enumerate(pieces)
        ),
        4,
    )

    @cache
    def best_score(suffix: str) -> int:
        return max(
            (
                scores[piece] + best_score(suffix[len(piece) :])
                for piece in pieces
                if suffix.startswith(piece)
            ),
            default=0,
        )

    ids = [
        piece_id for chunk in chunks for piece_id in viterbi.feed(chunk)
    ] + viterbi.finish()
    assert "".join(pieces[n] for n in ids) == text and sum(
        scores[pieces[n]] for n in ids
    ) == best_score(text)
    assert viterbi.feed(text) + viterbi.finish() == ids


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(-4, -1), min_size=4
    ),
    st.lists(st.text("ab", max_size=5), max_size=8),
)
def test_pair_constrained_viterbi_matches_bpe_merges(extra_scores, chunks):
    scores = {"a": -9, "b": -9, **extra_scores}
    pieces = list(scores)
    tokens = list("".join(chunks))
    while candidates := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(tokens))
        if a + b in scores
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]

    matcher = build_piece_matcher((piece, 0, n) for n, piece in enumerate(pieces))
    viterbi = StreamingViterbi(
        matcher, 4, PairCompatibilityCache(dict(enumerate(pieces)), scores)
    )
    ids = [
        piece_id for chunk in chunks for piece_id in viterbi.feed(chunk)
    ] + viterbi.finish()
    assert [pieces[n] for n in ids] == tokens
    assert viterbi.feed("".join(chunks)) + viterbi.finish() == ids


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text("the rain.=-\n") | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=1,
    )
)
def test_bpe_encoding_matches_sentencepiece(model, library, texts):
    texts = [text.replace("▁", " ") for text in texts]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_emits_ids_as_paths_converge(model):
    viterbi = StreamingViterbi(model.matcher, model.longest_piece, model.successions)
    for character in prose(200, 1).replace(" ", ""):
        viterbi.feed(character)
        assert (
            len(viterbi.window) < model.longest_piece
            and viterbi.pending < 4 * model.longest_piece
        )


def test_emits_no_ids_while_best_path_is_ambiguous():
    viterbi = StreamingViterbi(
        build_piece_matcher(
            [("a", -9, 0), ("b", -20, 1), ("ab", -1, 2), ("ba", -1, 3)]
        ),
        2,
    )
    assert viterbi.feed("ba" * 50 + "b") == []
    assert viterbi.feed("a") + viterbi.finish() == [3] * 51


@pytest.mark.parametrize("has_bytes", [True, False])
def test_unigram_encoding_matches_sentencepiece(library, has_bytes):
    # Reuse the public vocabulary as a unigram model with synthetic scores.
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        library.serialized_model_proto()
    )
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        proto.trainer_spec.UNIGRAM,
        has_bytes,
    )
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -4 - piece_id * 7919 % 1024 / 128
        piece.type = (
            piece.CONTROL if piece.type == piece.BYTE and not has_bytes else piece.type
        )
    if not has_bytes:
        proto.pieces.add(piece="of▁the", score=-0.5)
        proto.normalizer_spec.add_dummy_prefix = False
    unigram = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = [
        "top of the 🧬 tree",
        "  two  spaces ",
        *(prose(20, 1, language) for language in SYLLABLES),
    ]
    assert PieceModel.of(unigram).encode(pa.array(texts)).to_pylist() == unigram.encode(
        texts
    )


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS), min_size=1))
def test_round_trip(model, library, texts):
    encoded = model.encode(pa.array(texts))
    assert (
        model.decode(encoded).to_pylist()
        == [library.decode(ids) for ids in encoded.to_pylist()]
        == texts
    )
    assert encoded.to_pylist() == [
        sum(model.stream(text and " " + text), []) for text in texts
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate([None, "", *EDGE_CASE_TEXTS, prose(20_000, 1), "x" * 1_000_000]),
        (None, "a"),
        (None, "a"),
    ]
    round_trip_df = with_decoded_text(
        with_piece_ids(
            with_conflicting_columns(documents(spark, rows), "IDS", "decoded"), model
        ),
        model,
    )
    assert_conflicting_columns_preserved(round_trip_df)
    assert values(round_trip_df, "doc_id", "decoded") == rows[-2:] + rows[:-2]
    assert values(round_trip_df.where("doc_id < 2"), "ids") == [(None,), ([],)]
    assert values(with_piece_ids(documents(spark, []), model)) == []


def test_invalid_ids_decode_to_replacement_characters(spark, model):
    ids_df = create_df(
        spark,
        "ids array<bigint>",
        [([1, 264, 2],), ([264, 0, -1, 10**10, None, 3 + 0xFF],)],
    )
    assert values(with_decoded_text(ids_df, model), "decoded") == [
        ("a",),
        ("a" + "�" * 5,),
    ]


def test_query_matches_sentencepiece(spark, small, library):
    encoded_df = encoded_documents(spark, small)
    assert values(
        encoded_df.selectExpr("count(*)", "every(round_trip)", "min(n_tokens) > 0")
    ) == [(1000, True, True)]
    texts = values(read_table(spark, small, "documents"), "doc_id", "text")
    assert values(encoded_df, "doc_id", "ids") == [
        (doc_id, library.encode(text)) for doc_id, text in texts
    ]
