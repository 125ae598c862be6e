"""SentencePiece encoding and decoding using unigram Viterbi search over a double-array trie (Kudo, 2018).

Each text is prefixed with a space, and the whitespace marker in a piece represents a space. Out-of-vocabulary
characters use byte fallback. No normalisation is applied and a literal marker is encoded as bytes, so decoding
is always lossless.
"""

import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.batches import (
    Ragged,
    view_text_buffer,
    map_texts,
    sizes_to_offsets,
    slice_by_size,
    to_struct_array,
)
from fundlake.llm.trie import STOP, DoubleArrayTrie

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"
SPACE = ord(" ")

# A byte-fallback character scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0

# Words are deduplicated per TEXT_SLICE_BYTES of text, then searched in lattices covering LATTICE_BYTES of words.
TEXT_SLICE_BYTES = 8 << 20
LATTICE_BYTES = 64 << 10


def to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert the scores of normal (non-special) pieces to log probabilities.

    Unigram scores are already log probabilities. A BPE model stores integer scores and orders its pieces by
    descending frequency, so probabilities are estimated from rank using Zipf's law.
    """
    if not np.array_equal(scores, np.round(scores)):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: the trie, each token's log score and bytes, and the byte-fallback token ids."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    spellings: pa.Array
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, by default from ``TOKENIZER_DIR``. The loaded model is shipped to executors."""
        model_path = path or str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        ]
        piece_to_id = {
            processor.id_to_piece(token_id)
            .replace(WORD_BOUNDARY_MARKER, " ")
            .encode(): token_id
            for token_id in normal_ids
        }
        if len(set(byte_ids)) < 256 or any(
            re.search(rb"[^ ] ", piece) for piece in piece_to_id
        ):
            raise ValueError(
                f"{model_path} must have byte fallback and no piece that spans words"
            )

        scores = np.zeros(len(processor))
        scores[normal_ids] = to_log_probabilities(
            np.array(processor.get_score(normal_ids))
        ).astype(np.float32)
        is_leading_byte = np.arange(256) >> 6 != 0b10
        scores[byte_ids[is_leading_byte]] = scores.min() - FALLBACK_PENALTY
        id_to_bytes = {token_id: piece for piece, token_id in piece_to_id.items()}
        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids.tolist())
        }
        token_bytes = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(len(processor))],
            pa.large_binary(),
        )
        return cls(DoubleArrayTrie.build(piece_to_id), scores, token_bytes, byte_ids)

    def _lattice(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and token id of every fallback byte and matching piece, shortest first."""
        positions = np.flatnonzero(labels != STOP)
        matches = [
            (1, positions, self.byte_ids[labels[positions]]),
            *self.trie.matches(labels),
        ]
        starts, ends, ids = zip(
            *((start, start + length, token_id) for length, start, token_id in matches)
        )
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(ids)

    def _viterbi(self, words: Ragged) -> Ragged:
        """Return the highest-scoring segmentation of each word, breaking ties in favour of longer earlier pieces.

        The lattice is split into independent segments at positions that no piece crosses. All segments are solved
        in one vectorised backward pass, so the step count equals the byte length of the longest segment.
        """
        labels = np.insert(words.values.astype(np.int16), words.offsets[1:], STOP)
        starts, ends, ids = self._lattice(labels)
        positions = np.arange(len(labels))
        terminal = len(labels)
        max_ends = positions + 1
        np.maximum.at(max_ends, starts, ends)
        is_boundary = np.concatenate(
            [[True], np.maximum.accumulate(max_ends) == positions + 1]
        )
        boundaries = np.flatnonzero(is_boundary)
        remaining = (np.repeat(boundaries[1:], np.diff(boundaries)) - positions)[starts]
        order = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        starts = starts[order]
        next_nodes = np.where(is_boundary[ends], terminal, ends)[order]
        ids = ids[order]

        best_scores = np.append(np.full(terminal, -np.inf), 0)
        path_scores = self.scores[ids]
        for low, high in pairwise(sizes_to_offsets(np.bincount(remaining)).tolist()):
            path_scores[low:high] += best_scores[next_nodes[low:high]]
            np.maximum.at(best_scores, starts[low:high], path_scores[low:high])
        best_edges = np.flatnonzero(path_scores == best_scores[starts])
        backpointers = np.zeros(terminal, np.int64)
        np.maximum.at(backpointers, starts[best_edges], best_edges)

        on_path = np.zeros(terminal, bool)
        frontier = boundaries[:-1][labels[boundaries[:-1]] != STOP]
        while len(frontier):
            on_path[frontier] = True
            frontier = next_nodes[backpointers[frontier]]
            frontier = frontier[frontier != terminal]
        path = np.flatnonzero(on_path)
        return Ragged(
            ids[backpointers[path]],
            np.searchsorted(path, words.offsets + np.arange(len(words.offsets))),
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids. A word includes its leading spaces, and pieces never cross word boundaries."""
        text_bytes = view_text_buffer(texts)
        non_empty = text_bytes.sizes > 0
        data = np.insert(text_bytes.values, text_bytes.offsets[:-1][non_empty], SPACE)
        offsets = sizes_to_offsets(text_bytes.sizes + non_empty)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = Ragged(data, word_offsets).to_binary().dictionary_encode()
        unique_words = words.dictionary
        encoded_batches = [
            self._viterbi(view_text_buffer(unique_words[batch]))
            for batch in slice_by_size(
                view_text_buffer(unique_words).sizes, LATTICE_BYTES
            )
        ]
        ids = pa.concat_arrays([batch.to_lists() for batch in encoded_batches]).take(
            words.indices
        )
        return Ragged(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to bytes and strip the leading space. Control and unknown ids are skipped."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.spellings)))
        token_bytes = view_text_buffer(self.spellings.take(ids.values))
        texts = Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        text_starts = texts.offsets[:-1][texts.sizes > 0]
        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[text_starts] = texts.values[text_starts] != SPACE
        return texts.where(keep_mask).to_binary().cast(pa.binary())


def encode_pieces(
    docs: DataFrame, model: PieceModel | None = None, text: str = "text"
) -> DataFrame:
    """Tokenise each full text, adding ``token_ids``, ``n_tokens``, ``n_byte_tokens`` and ``round_trip`` columns.

    ``round_trip`` indicates whether the ids decode to the original text. All rows are kept, including duplicates and
    nulls; null or empty text has no tokens. Existing columns with these names are replaced. No shuffle is required.
    """
    model = model or PieceModel.load()
    is_byte = np.isin(np.arange(len(model.scores)), model.byte_ids)

    def encode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return to_struct_array(
            token_ids=ids.to_lists(),
            n_tokens=ids.sizes.astype(np.int64),
            n_byte_tokens=ids.sum(is_byte[ids.values]).astype(np.int64),
            round_trip=pc.equal(model.decode(ids), texts.cast(pa.binary())),
        )

    schema = "token_ids array<int>, n_tokens bigint, n_byte_tokens bigint, round_trip boolean"
    encoded = map_texts(encode, schema, text, limit=TEXT_SLICE_BYTES)
    return docs.withColumns(
        {
            name: encoded[name]
            for name in ("token_ids", "n_tokens", "n_byte_tokens", "round_trip")
        }
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel | None = None,
    ids: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Decode each list of token ids into the ``output`` column, replacing it if it exists.

    A null list decodes to an empty string; null, control and unknown ids are skipped; invalid UTF-8 becomes U+FFFD.
    """
    model = model or PieceModel.load()

    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        batches = (
            Ragged(
                id_lists[rows].flatten().fill_null(-1).to_numpy(),
                sizes_to_offsets(sizes[rows]),
            )
            for rows in slice_by_size(sizes)
        )
        return pa.concat_arrays([model.decode(batch) for batch in batches])

    return df.withColumn(
        output, F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))
    )
