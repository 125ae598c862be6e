"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from fundlake.llm import jobs
from fundlake.llm.corpus import read_table
from tests.support.compare import sorted_rows
from tests.support.frames import executed_plan, make_df

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FAKE_KEY = "q7Zr2Xk9Lw4Vb8Nc1Jh6Tg3Pd5Fs0MyA"
SAMPLE_TEXTS = [
    "😀é PassWord = 'hunter22' and api_key:abcde and ApiKey\":abcdef",
    "token=token=abcdefgh, secret=ab secret=\nabcdefg ſecret=abcdefg",
    f"xAKIA{'B' * 16} AKIA{'B' * 15} {'a1' * 12} {'a' * 23} token = {'0f' * 20}",
    None,
    "",
]


def reference_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(rule_index == i for _, rule_index, _ in spans) for i in range(len(RULES))
    ]
    serialized_spans = ",".join(span for *_, span in spans)
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_job_matches_reference_scan(spark, corpus_dir, tmp_path):
    edge_cases = make_df(
        spark,
        "doc_id bigint, text string",
        [(-1 - i, text) for i, text in enumerate(SAMPLE_TEXTS)],
    )
    docs = (
        read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .union(edge_cases)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.document_secrets(spark, str(tmp_path))
    assert sorted_rows(result) == sorted(reference_scan(*row) for row in docs.collect())
    assert executed_plan(result).count("by_slice(") == 1
