"""Text embedding with a pluggable model."""

import hashlib
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.matrices import from_matrix, unit_rows
from fundlake.operators.memory import release_memory

# A model takes texts and returns one vector per text. It is pickled and called on the executors.
EmbeddingModel = Callable[[list[str]], Sequence[Sequence[float]] | np.ndarray]

TEXTS_PER_CALL = 200
DEFAULT_TEXT_COLUMNS = ("input", "text")

# One extra commit costs about as much as embedding this much text, so 1 GiB is committed in 16 batches.
COMMIT_BYTES = 4 << 20


@dataclass(frozen=True)
class HashingModel:
    """A feature-hashing substitute for a language model: word counts bucketed by MD5 and L2-normalized.

    It captures word overlap rather than meaning, but is deterministic and needs no external service. Text is
    tokenized on spaces, tabs and line breaks, and only ASCII letters are lower-cased.
    """

    dimensions: int = 64

    def __call__(self, texts: list[str]) -> np.ndarray:
        to_spaces = bytes.maketrans(b"\t\r\n", b"   ")
        words = [
            text.encode().lower().translate(to_spaces).split(b" ") for text in texts
        ]
        buckets = {
            word: hashlib.md5(word, usedforsecurity=False).digest()[0] % self.dimensions
            for word in set().union(*words)
        }
        counts = np.zeros((len(texts), self.dimensions))
        for row, text_words in zip(counts, words):
            row += np.bincount(
                [buckets[word] for word in text_words if word],
                minlength=self.dimensions,
            )
        return unit_rows(counts)


DEFAULT_MODEL = HashingModel()


def table_for_model(prefix: str, model: EmbeddingModel) -> str:
    """Return the embedding table name. Named models get their own, as vectors are not comparable across models."""
    name = getattr(model, "name", None)
    return f"{prefix}_{zlib.crc32(name.encode()):08x}" if name else prefix


def resolve_text_column(df: DataFrame, name: str | None = None) -> str:
    """Return the first of ``name``, 'input' and 'text' that is a column of ``df``."""
    for candidate in (name, *DEFAULT_TEXT_COLUMNS):
        if candidate in df.columns:
            return candidate
    raise ValueError(f"No text column to embed among {df.columns}")


def embed(
    df: DataFrame,
    text_column: str | None = None,
    model: EmbeddingModel = DEFAULT_MODEL,
    texts_per_call: int = TEXTS_PER_CALL,
) -> DataFrame:
    """Add the model's vector as an ``embedding`` column, dropping rows with null or empty text.

    Each task batches its own rows, so batching needs no row numbering or shuffle. The job fails if the model
    returns the wrong number of vectors, because they could not be matched to rows.
    """
    resolved_column = resolve_text_column(df, text_column)

    def embed_batch(texts: list[str]) -> np.ndarray:
        vectors = model(texts)
        if len(vectors) != len(texts):
            raise ValueError(
                f"The model returned {len(vectors)} vectors for {len(texts)} texts"
            )
        return np.asarray(vectors, dtype=np.float64)

    @F.arrow_udf("array<double>")
    def embed_texts(texts: pa.Array) -> pa.Array:
        starts = range(0, len(texts), texts_per_call)
        vectors = np.vstack(
            [
                embed_batch(texts.slice(start, texts_per_call).to_pylist())
                for start in starts
            ]
        )
        release_memory()
        return from_matrix(vectors)

    # Mark the UDF non-deterministic so that filter pushdown cannot cause a second model call.
    return df.where(F.col(resolved_column) != "").withColumn(
        "embedding", embed_texts.asNondeterministic()(resolved_column)
    )
