"""Encode text to SentencePiece token ids with streaming Viterbi, and decode ids back to text."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from riskloom.llm.arrays import (
    as_binary,
    binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
)
from riskloom.llm.frames import with_arrow_columns
from riskloom.llm.merges import PairCompatibilityCache
from riskloom.llm.viterbi import StreamingViterbi, build_piece_matcher

DEFAULT_MODEL = "piece_bpe_32k.model"

# Lone surrogates never occur in valid text, so they are safe sentinels for separators, the unknown piece and raw bytes.
_BREAK = "\ud800"
_UNKNOWN = "\ud801"
_FIRST_BYTE = 0xDC00
_BREAK_ID = -1
_CHUNK_CHARS = 1024
_SLICE_BYTES = 8 << 20


class _ByteFallbackTable(dict):
    """A ``str.translate`` table mapping out-of-vocabulary characters to bytes, or to unknown without byte fallback."""

    def __init__(self, characters: Iterable[str], has_bytes: bool):
        super().__init__(
            {ord(character): ord(character) for character in [*characters, _BREAK]}
        )
        self.has_bytes = has_bytes

    def __missing__(self, code_point: int) -> str:
        return (
            "".join(chr(_FIRST_BYTE + byte) for byte in chr(code_point).encode())
            if self.has_bytes
            else _UNKNOWN
        )


def _build_split_pair_mask(piece_texts: Iterable[str]) -> np.ndarray:
    """Return a mask, indexed by 16-bit byte pair, of the pairs that never occur within a piece or UTF-8 character."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for first, second in {
        pair for piece in piece_texts for pair in pairwise(piece.encode())
    }:
        can_split[first, second] = False
    return can_split.ravel()


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with piece scores and, for BPE models, the piece transitions its merges allow.

    No Unicode normalization is applied, and a literal control piece such as ``<s>`` is treated as ordinary
    text. Encoding is therefore lossless if the vocabulary has byte pieces.
    """

    matcher: ahocorasick.Automaton
    successions: PairCompatibilityCache | None
    alphabet: _ByteFallbackTable
    surfaces: pa.LargeBinaryArray
    longest_piece: int
    unknown_id: int
    prefix: str
    splits_pair: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        return cls.of(sentencepiece.SentencePieceProcessor(model_file=path))

    @classmethod
    def of(cls, model: sentencepiece.SentencePieceProcessor) -> "PieceModel":
        """Build a ``PieceModel`` from a loaded SentencePiece processor.

        Unigram scores are log-probabilities and are used unchanged. BPE scores are integer merge ranks. They
        constrain which pieces may be adjacent, so the only valid path yields the same ids as applying the merges.
        The one exception is a literal ``▁``, which is encoded as bytes so that it survives a round trip.
        """
        ids = range(model.get_piece_size())
        piece_texts = [model.id_to_piece(i).replace("▁", " ") for i in ids]
        raw_bytes = {i: int(piece_texts[i][1:-1], 16) for i in ids if model.is_byte(i)}
        skipped_ids = {i for i in ids if model.is_control(i) or model.is_unused(i)}
        scores = {
            i: model.get_score(i)
            for i in ids
            if not (i in raw_bytes or i in skipped_ids or model.is_unknown(i))
        }
        pair_cache = None
        if all(score.is_integer() for score in scores.values()):
            pair_cache = PairCompatibilityCache(
                {i: piece_texts[i] for i in scores},
                {piece_texts[i]: scores[i] for i in scores},
            )
            scores = dict.fromkeys(scores, 0.0)

        pieces = [(piece_texts[i], score, i) for i, score in scores.items()]
        sentinels = [(chr(_FIRST_BYTE + byte), 0.0, i) for i, byte in raw_bytes.items()]
        sentinels += [(_UNKNOWN, 0.0, model.unk_id()), (_BREAK, 0.0, _BREAK_ID)]
        surfaces = [
            (
                bytes([raw_bytes[i]])
                if i in raw_bytes
                else piece_texts[i].encode() * (i in scores)
            )
            for i in ids
        ]
        surfaces[model.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
        return cls(
            matcher=build_piece_matcher([*pieces, *sentinels]),
            successions=pair_cache,
            alphabet=_ByteFallbackTable(
                (piece for piece, _, _ in pieces if len(piece) == 1),
                len(raw_bytes) == 256,
            ),
            surfaces=pa.array(surfaces, pa.large_binary()),
            longest_piece=max(len(piece) for piece, _, _ in pieces),
            unknown_id=model.unk_id(),
            prefix=" " if model.normalize("a").startswith("▁") else "",
            splits_pair=_build_split_pair_mask(piece for piece, _, _ in pieces),
        )

    def stream(self, chunks: Iterable[str]) -> Iterator[list[int]]:
        """Yield the ids finalized by each chunk, then the remaining ids. The caller must prepend ``prefix``."""
        viterbi = StreamingViterbi(self.matcher, self.longest_piece, self.successions)
        for chunk in chunks:
            yield viterbi.feed(chunk.translate(self.alphabet))
        yield viterbi.finish()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids.

        Every segmentation splits between two characters that are never adjacent in a piece, as at most word
        boundaries. Spans between such splits encode the same in any context, so only the batch's distinct words
        go through Viterbi.
        """
        prefix = self.prefix.encode()
        data, text_offsets = flatten_to_bytes(
            pa.array([text and prefix + text for text in as_binary(texts).to_pylist()])
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.splits_pair[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()

        joined = "".join(
            [
                word.decode(errors="replace") + _BREAK
                for word in words.dictionary.to_numpy(False)
            ]
        )
        chunks = (
            joined[start : start + _CHUNK_CHARS]
            for start in range(0, len(joined), _CHUNK_CHARS)
        )
        ids = np.fromiter(chain.from_iterable(self.stream(chunks)), np.int32)
        token_counts = np.diff(np.flatnonzero(ids == _BREAK_ID), prepend=-1) - 1
        encoded_words = pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), ids[ids != _BREAK_ID]
        ).take(words.indices)
        offsets = encoded_words.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(
            offsets, encoded_words.values, mask=texts.is_null()
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = encoded.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, offsets = flatten_to_bytes(self.surfaces.take(ids))
        joined = binary_array(
            data,
            offsets[
                lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = [
            text.decode(errors="replace").removeprefix(self.prefix)
            for text in joined.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=encoded.is_null().to_numpy(zero_copy_only=False)
        )


def with_piece_ids(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``: null for null text and an empty array for empty text.

    With ``verify``, also decode the ids and add ``round_trip``, which is true if the result matches the text.
    Ties between equally probable segmentations favour longer trailing pieces. Rows are encoded independently
    without a shuffle, so duplicate rows get identical ids and empty input gives empty output. Existing columns
    with the output names are overwritten.
    """

    def encode_batch(texts: pa.Array) -> dict:
        ids = model.encode(texts)
        return {
            "ids": ids,
            "round_trip": verify and pc.equal(model.decode(ids), texts).fill_null(True),
        }

    output_schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return with_arrow_columns(docs, ["text"], encode_batch, output_schema, _SLICE_BYTES)


def with_decoded_text(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, or null if ``ids`` is null.

    Control pieces are skipped. The unknown piece, null or out-of-range ids, and invalid UTF-8 bytes each decode
    to the replacement character. Rows are decoded independently and in full, so duplicate rows get identical
    text. Empty input gives empty output, and an existing ``decoded`` column is overwritten.
    """
    return with_arrow_columns(
        df, ["ids"], lambda ids: {"decoded": model.decode(ids)}, "decoded string"
    )
