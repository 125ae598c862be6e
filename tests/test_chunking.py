import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundlake.operators.chunking import (
    DEFAULT_SIZES,
    ChunkSizes,
    chunk_texts,
    overlapping_pieces,
    pack_paragraphs,
)
from tests.support.compare import sorted_rows
from tests.support.frames import make_df

SMALL_CHUNK_SIZES = ChunkSizes(target=30, maximum=40, overlap=12, minimum=6)


@pytest.mark.parametrize(
    ("paragraph_lengths", "chunk_lengths"),
    [
        ([], []),
        ([399, 399], [800]),
        ([399, 400], [399, 400]),
        ([900, 50], [952]),
        ([50, 900], [50, 900]),
        ([1000, 119, 1000, 120], [1121, 1000, 120]),
        ([2500], [1000, 1000, 800]),
        ([1001, 200], [1000, 151, 200]),
    ],
)
def test_chunk_lengths_at_size_limits(paragraph_lengths, chunk_lengths):
    chunks = pack_paragraphs(
        ["x" * length for length in paragraph_lengths], DEFAULT_SIZES
    )
    assert [len(chunk) for chunk in chunks] == chunk_lengths


@pytest.mark.parametrize(("word", "first_piece"), [(600, 1000), (601, 601)])
def test_splits_at_word_boundary_only_past_minimum_offset(word, first_piece):
    assert (
        len(next(overlapping_pieces("x" * word + " " + "y" * 900, DEFAULT_SIZES)))
        == first_piece
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 25), max_size=8))
def test_chunks_cover_all_words_and_have_bounded_length(words_per_paragraph):
    paragraphs = [
        " ".join(f"w{i}.{j}" for j in range(word_count))
        for i, word_count in enumerate(words_per_paragraph)
    ]
    chunks = pack_paragraphs(paragraphs, SMALL_CHUNK_SIZES)
    assert set(" ".join(paragraphs).split()) <= set(" ".join(chunks).split())
    assert all(
        0 < len(chunk) <= SMALL_CHUNK_SIZES.maximum + 2 + SMALL_CHUNK_SIZES.minimum
        for chunk in chunks
    )


@pytest.mark.parametrize("overlap", [-1, 100, 101])
def test_rejects_out_of_range_overlap(overlap):
    with pytest.raises(ValueError, match="overlap"):
        ChunkSizes(maximum=100, overlap=overlap)


def test_chunk_sizes_propagate_to_executors_and_count_code_points(spark):
    emoji = "\N{ROCKET}"
    pages = make_df(
        spark, "page int, text string", [(1, emoji * 50), (2, None), (3, " \n")]
    )
    assert sorted_rows(chunk_texts(pages, "text", SMALL_CHUNK_SIZES)) == [
        (1, 1, emoji * 40),
        (1, 2, emoji * 22),
    ]
