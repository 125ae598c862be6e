"""Tests for exact deduplication."""

import re
from collections import defaultdict

from fundlake.llm import jobs
from fundlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.corpora import make_documents, with_clashing_columns
from tests.support.compare import assert_matches_definition, sorted_rows
from tests.support.frames import make_df


def brute_force(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    )


def test_job_matches_definition(spark, corpus_dir):
    assert_matches_definition(
        jobs.exact_duplicates(spark, corpus_dir), "exact_duplicates", corpus_dir
    )


def test_texts_differing_by_one_byte_at_any_offset_are_not_duplicates(
    spark, many_tasks
):
    base = "x" * 400_000
    boundaries = [0, 63, 64, 65, 1087, 1088, 1089, 17_471, 17_472, 399_999]
    texts = [
        base,
        base,
        *(
            base[:pos] + "y" + base[pos + 1 :]
            for pos in boundaries
            for _ in range(1 + pos % 2)
        ),
    ]
    texts += [base[:length] for length in boundaries for _ in range(2)]
    texts += [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a\x0b\r b",
        " a b",
        "A b",
        "a\xa0b",
        "a\0",
        "a",
        "é" * 40,
        "é" * 39 + "è",
    ]
    texts += ["a third of all rows"] * 25
    assert sorted_rows(
        exact_duplicate_groups(make_documents(spark, texts))
    ) == brute_force(texts)


def test_drop_exact_duplicates_preserves_schema_and_deduplicates_ids(spark, many_tasks):
    rows = [
        (1, "a  b"),
        (1, "a  b"),
        (2, "a b"),
        (3, "c"),
        (3, "d"),
        (4, "c"),
        (None, "e"),
        (5, None),
        (6, ""),
    ]
    docs = with_clashing_columns(make_df(spark, "doc_id bigint, text string", rows))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted_rows(deduplicated, "doc_id", "text") == [
        (1, "a  b"),
        (3, "d"),
        (4, "c"),
        (5, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(make_documents(spark, [])).collect() == []
