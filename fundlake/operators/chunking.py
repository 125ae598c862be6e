"""Text chunking for retrieval.

Cleaning and paragraph splitting run in the JVM. Each chunk boundary depends on the previous one, so chunking
runs in Python on Arrow batches, where slicing a string does not rescan it.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import normalize, split_paragraphs
from fundlake.operators.memory import release_memory

PARAGRAPH_BREAK = "\n\n"

# Limit the rows converted to Python strings at once, as these can take up to four times their UTF-8 size.
ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ChunkSizes:
    """Chunk size settings, in code points.

    Paragraphs are packed up to ``target``. A paragraph longer than ``maximum`` is split into pieces that overlap by
    ``overlap`` and end at a word boundary if there is one beyond ``boundary_share`` of the maximum. A chunk
    shorter than ``minimum`` is merged into the previous chunk.
    """

    target: int = 800
    maximum: int = 1000
    overlap: int = 150
    minimum: int = 120
    boundary_share: float = 0.6

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.maximum:
            raise ValueError(
                f"overlap must be at least 0 and below the maximum of {self.maximum}"
            )


DEFAULT_SIZES = ChunkSizes()


def overlapping_pieces(text: str, sizes: ChunkSizes) -> Iterator[str]:
    """Split normalised text into overlapping pieces up to the maximum length. Short or empty text yields one piece."""
    start = 0
    while len(text) - start > sizes.maximum:
        piece = text[start : start + sizes.maximum].strip()
        consumed = sizes.maximum
        boundary = max(piece.rfind(" "), piece.rfind("\n"))
        if boundary > sizes.maximum * sizes.boundary_share:
            piece = piece[:boundary].rstrip()
            consumed = len(piece)
        if piece:
            yield piece
        start += max(consumed - sizes.overlap, 1)
    yield text[start:].lstrip()


def pack_paragraphs(page: Iterable[str], sizes: ChunkSizes) -> list[str]:
    """Greedily pack a page's paragraphs into chunks."""
    groups: list[list[str]] = []
    remaining_chars = 0
    for paragraph in page:
        required_chars = len(PARAGRAPH_BREAK) + len(paragraph)
        if required_chars <= remaining_chars:
            groups[-1].append(paragraph)
            remaining_chars -= required_chars
        else:
            remaining_chars = sizes.target - len(paragraph)
            pieces = (
                [paragraph]
                if remaining_chars >= 0
                else overlapping_pieces(paragraph, sizes)
            )
            groups.extend([piece] for piece in pieces)

    texts = [PARAGRAPH_BREAK.join(group) for group in groups]
    starts = [i for i, text in enumerate(texts) if i == 0 or len(text) >= sizes.minimum]
    return [
        PARAGRAPH_BREAK.join(texts[start:end])
        for start, end in zip(starts, [*starts[1:], None])
    ]


def _split_batch(
    batch: pa.Array, cut: Callable[..., Iterable[str]], sizes: ChunkSizes
) -> pa.Array:
    def split_rows(start: int) -> pa.Array:
        rows = batch.slice(start, ROWS_PER_BATCH).to_pylist()
        return pa.array([list(cut(row, sizes)) for row in rows], pa.list_(pa.string()))

    parts = pa.concat_arrays(
        [split_rows(start) for start in range(0, len(batch) or 1, ROWS_PER_BATCH)]
    )
    release_memory()
    return parts


def _explode_with_sequence(
    df: DataFrame, text: str, parts: Column, prefix: str
) -> DataFrame:
    passthrough_cols = [column for column in df.columns if column != text]
    exploded = df.select(
        *passthrough_cols, F.posexplode(parts).alias(f"{prefix}_seq", f"{prefix}_text")
    )
    return exploded.withColumn(
        f"{prefix}_seq", F.col(f"{prefix}_seq").cast("bigint") + 1
    )


def split_long_texts(
    df: DataFrame, text: str, sizes: ChunkSizes = DEFAULT_SIZES
) -> DataFrame:
    """Explode a text column into one row per overlapping piece, with ``piece_seq`` (1-based) and ``piece_text``."""

    @F.arrow_udf("array<string>")
    def split_udf(texts: pa.Array) -> pa.Array:
        return _split_batch(texts, overlapping_pieces, sizes)

    return _explode_with_sequence(df, text, split_udf(normalize(text)), "piece")


def chunk_texts(
    df: DataFrame, text: str, sizes: ChunkSizes = DEFAULT_SIZES
) -> DataFrame:
    """Explode a text column into one row per chunk, with ``chunk_seq`` (1-based) and ``chunk_text``."""

    @F.arrow_udf("array<string>")
    def chunk_udf(pages: pa.Array) -> pa.Array:
        return _split_batch(pages, pack_paragraphs, sizes)

    return _explode_with_sequence(df, text, chunk_udf(split_paragraphs(text)), "chunk")
