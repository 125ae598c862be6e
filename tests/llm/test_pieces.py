"""Tests for the double-array trie and SentencePiece encoding and decoding."""

import math
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from fundlake.llm import jobs
from fundlake.llm.corpus import read_table
from fundlake.llm.pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode_pieces,
    encode_pieces,
    to_log_probabilities,
)
from fundlake.llm.trie import STOP, DoubleArrayTrie
from tests.llm.corpora import make_documents
from tests.support.compare import sorted_rows
from tests.support.frames import executed_plan, make_df

FRAGMENTS = [
    " ",
    "   ",
    "\n",
    "\r",
    "\0",
    "▁",
    "the",
    "ing",
    "inter",
    "a",
    "é",
    "中",
    "😀",
    "𠀀",
    "<s>",
    "<0x41>",
    ".",
]
TEXTS = st.lists(st.text(max_size=3) | st.sampled_from(FRAGMENTS)).map("".join)


@cache
def model() -> PieceModel:
    return PieceModel.load()


@cache
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@cache
def piece_scores() -> dict[str, float]:
    normal_piece_ids = range(max(model().byte_ids) + 1, len(library()))
    return {
        library().id_to_piece(i).replace("▁", " "): model().scores[i]
        for i in normal_piece_ids
    }


def best_score(text: str) -> float:
    """Compute the optimal segmentation score by trying every piece at every position in the text."""
    text, best = f" {text}" if text else "", [0.0]
    for end in range(1, len(text) + 1):
        candidate_scores = (
            best[start] + piece_scores().get(text[start:end], -math.inf)
            for start in range(end)
        )
        best.append(max(best[-1] + model().scores.min(), *candidate_scores))
    return best[-1]


@settings(deadline=None)
@given(
    st.sets(
        st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=5).map(bytes)
    ),
    st.data(),
)
def test_trie_finds_every_key_at_every_position(keys, data):
    entries = {key: value for value, key in enumerate(keys)}
    text = bytes(data.draw(st.lists(st.sampled_from([0, 1, 2, 97, 255]))))
    matches = DoubleArrayTrie.build(entries).matches(np.array([*text, STOP]))
    actual = {
        (start, length, value)
        for length, starts, values in matches
        for start, value in zip(starts, values)
    }
    positions = range(len(text))
    assert actual == {
        (pos, len(key), entries[key])
        for key in keys
        for pos in positions
        if text.startswith(key, pos)
    }


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encoding_is_optimal_and_round_trips(texts):
    ids = model().encode(pa.array(texts, pa.string()))
    assert ids.sum(model().scores[ids.values]) == pytest.approx(
        [best_score(text) for text in texts]
    )
    assert model().decode(ids).to_pylist() == [text.encode() for text in texts]


def test_log_probabilities_are_preserved_and_ranks_are_converted():
    assert list(to_log_probabilities(np.array([-1.5, -2.0]))) == [-1.5, -2.0]
    assert np.exp(to_log_probabilities(np.array([0.0, -1.0, -1e9]))) == pytest.approx(
        np.array([6, 3, 2]) / 11
    )


def test_job_matches_sentencepiece_unigram_encoder(spark, corpus_dir):
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        library().serialized_model_proto()
    )
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece, score in zip(proto.pieces, model().scores, strict=True):
        piece.score = score
    unigram = sentencepiece.SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )

    encoded = jobs.document_pieces(spark, corpus_dir)
    assert executed_plan(encoded).count("by_slice(") == 1
    for row in encoded.join(
        read_table(spark, corpus_dir, "documents"), "doc_id", "right"
    ).collect():
        assert row.round_trip and library().decode(row.token_ids) == row.text
        # Compare scores rather than ids: reordered pieces tie, and rounding decides which order SentencePiece picks.
        assert model().scores[row.token_ids].sum() == pytest.approx(
            model().scores[unigram.encode(row.text)].sum()
        )


def test_edge_case_rows_are_preserved_and_round_trip(spark):
    texts = [None, "", " ", "a▁b 𠀀", "word " * 300_000 + "end", "z" * 30_000]
    docs = make_documents(spark, texts).withColumnRenamed("size", "n_tokens")
    decoded = decode_pieces(encode_pieces(docs.union(docs), model()), model())
    expected = [
        (doc_id, text or "", 7 * ("▁" in (text or "")))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted_rows(decoded, "doc_id", "text", "n_byte_tokens") == sorted(
        expected * 2
    )
    assert decode_pieces(encode_pieces(docs.limit(0), model()), model()).collect() == []


def test_decode_handles_control_tokens_invalid_ids_and_incomplete_utf8(spark):
    word_id = library().piece_to_id("▁the")
    lead_byte_id = int(model().byte_ids[0xC3])
    rows = [
        (1, None),
        (2, []),
        (3, [library().bos_id(), word_id, None, -5, 10**6, word_id]),
        (4, [lead_byte_id]),
    ]
    decoded = decode_pieces(
        make_df(spark, "doc_id int, token_ids array<int>", rows), model()
    )
    assert sorted_rows(decoded, "doc_id", "text") == [
        (1, ""),
        (2, ""),
        (3, "the the"),
        (4, "�"),
    ]
