"""Tests for document ingestion from local directories and embedding with pluggable models."""

import importlib
import json
import sys
from types import SimpleNamespace

import pytest

from fundlake.operators.embedding import HashingModel, embed, resolve_text_column
from fundlake.plans.documents.embeddings import (
    append_embeddings,
    get_latest_vectors,
    unpack_responses,
)
from fundlake.plans.documents.pages import parse_outcomes
from fundlake.plans.documents.store import (
    DOCUMENT_LAYER,
    FAILED_FILE_TABLE,
    run_document_job,
    store_documents,
)
from fundlake.sources.documents import parse_files, read_pdf
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import EMBEDDING_RESPONSES, FILES
from tests.support.compare import assert_matches_definition, sorted_rows
from tests.support.frames import at, make_df


def test_document_job_builds_tables_and_reports(namespace, tmp_path):
    input_dir = tmp_path / "in box 안내"
    # Synthetic test data, including one deliberately corrupted file.
    contents = {
        "a/보고 5%.pdf": b"one\f\f three ",
        "empty.pdf": b"",
        "bad.pdf": b"\xff",
        "x.PDF": b"x",
        "x.txt": b"",
    }
    for name, content in contents.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)

    run_document_job(str(input_dir), namespace)
    result = run_document_job(str(input_dir), namespace)
    assert [
        (row.source_path, row.page_num, row.chunk_text)
        for row in result.preview.collect()
    ] == [
        ("/a/보고 5%.pdf", 1, "one"),
        ("/a/보고 5%.pdf", 3, "three"),
    ]
    assert {"doc_id", "parsed_at"} <= set(
        result.pages.columns
    ) and "chunked_at" in result.chunks.columns
    assert sorted_rows(result.page_quality) == [("보고 5%.pdf", 3, 1, 8 / 3)]
    assert sorted_rows(result.chunk_lengths, "chunk_cnt", "p50_len") == [(2, 4)]
    failed_files = namespace.table(DOCUMENT_LAYER, FAILED_FILE_TABLE).read()
    assert sorted_rows(failed_files, "source_path", "reason") == [
        ("/bad.pdf", "undecodable"),
        ("/empty.pdf", "empty"),
    ]


def test_files_with_hidden_or_special_names_are_read_exactly_once(
    spark, namespace, tmp_path
):
    names = [
        "a.pdf",
        "_b.pdf",
        ".c.pdf",
        "_in/d.pdf",
        "k=v/.e/f:g [1]*.pdf",
        "h.pdf/i.pdf",
        f"{'long' * 60}.pdf",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    read_count = spark.sparkContext.accumulator(0)

    def read_and_count(content):
        read_count.add(1)
        return [content.decode()]

    chunks = run_document_job(str(tmp_path), namespace, reader=read_and_count).chunks
    assert sorted_rows(chunks, "source_path", "chunk_text") == sorted(
        (f"/{name}", name) for name in names
    )
    assert read_count.value == len(names)


def test_file_chunks_match_sql_definition(spark, data_dir, namespace):
    result = store_documents(LandingZone(spark, data_dir).read(FILES), namespace)
    assert_matches_definition(result.chunks.drop("chunked_at"), "file_chunks", data_dir)


def test_directory_without_documents_raises(namespace, tmp_path):
    (tmp_path / "notes.txt").write_text("no document")
    with pytest.raises(FileNotFoundError):
        run_document_job(str(tmp_path), namespace)


def test_reader_failure_does_not_affect_other_files(spark):
    rows = [
        ("/a.pdf", at(1, 1), b'["one", "two"]'),
        ("/b.pdf", at(1, 1), b"{"),
        ("/c.pdf", at(1, 1), None),
    ]
    report = parse_outcomes(
        parse_files(make_df(spark, FILES.schema, rows), reader=json.loads)
    )
    assert sorted_rows(report, "source_file", "reason", "page_cnt") == [
        ("a.pdf", None, 2),
        ("b.pdf", "unreadable", 0),
        ("c.pdf", "missing", 0),
    ]


def test_pypdf_is_used_only_for_content_with_pdf_header(monkeypatch):
    def open_pdf(stream):
        return SimpleNamespace(
            pages=[SimpleNamespace(extract_text=lambda: f"{len(stream.read())} bytes")]
        )

    # Stub pypdf because it is an optional dependency.
    monkeypatch.setitem(sys.modules, "pypdf", SimpleNamespace(PdfReader=open_pdf))
    assert read_pdf(b"%PDF-1.7\n\xe2") == ["10 bytes"]
    assert read_pdf(b"one\fabout %PDF-1.7") == ["one", "about %PDF-1.7"]


def test_plain_text_files_bypass_pdf_reader(spark, monkeypatch):
    def stub_reader(content):
        return ["from the reader"]

    monkeypatch.setattr("fundlake.sources.documents.read_pdf", stub_reader)
    # Synthetic test data, including one deliberately corrupted file.
    contents = {
        "a": b"%PDF-1.7\n\xe2",
        "b": b"one\f\fabout %PDF-",
        "c": b"\xff",
        "d": b"",
        "e": None,
    }
    rows = [(f"/{name}.pdf", at(1, 1), content) for name, content in contents.items()]
    assert sorted_rows(
        parse_files(make_df(spark, FILES.schema, rows), stub_reader),
        "source_file",
        "reason",
        "pages",
    ) == [
        ("a.pdf", None, ["from the reader"]),
        ("b.pdf", None, ["one", "", "about %PDF-"]),
        ("c.pdf", "undecodable", None),
        ("d.pdf", "empty", None),
        ("e.pdf", "missing", None),
    ]


def test_missing_dependency_fails_entire_job(spark, monkeypatch):
    monkeypatch.setitem(sys.modules, "pypdf", None)
    with pytest.raises(ImportError, match="needs pypdf"):
        read_pdf(b"%PDF-1.7")
    documents = make_df(spark, FILES.schema, [("/a.pdf", at(1, 1), b"%PDF-1.7")])
    with pytest.raises(Exception, match="ModuleNotFoundError"):
        parse_files(
            documents, reader=lambda _: importlib.import_module("no_such_reader")
        )


def test_resolve_text_column_falls_back_to_input_then_text(spark):
    df = make_df(spark, "text string, input string, body string", [])
    assert [
        resolve_text_column(df, "body"),
        resolve_text_column(df, "x"),
        resolve_text_column(df.drop("input")),
    ] == [
        "body",
        "input",
        "text",
    ]
    with pytest.raises(ValueError, match="No text column"):
        resolve_text_column(df.select("body"))


def test_hashing_model_lowercases_ascii_only():
    upper, lower, accented, blank = HashingModel()(
        ["ETF Ä", "etf\tÄ", "etf ä", " \n"]
    ).tolist()
    assert upper == lower != accented and not any(blank)


def test_embedding_batch_size_is_capped_at_200(spark):
    texts = spark.range(450, numPartitions=1).selectExpr("string(id) AS text")
    embeddings = embed(
        texts, model=lambda batch: [[int(text), len(batch)] for text in batch]
    )
    assert sorted_rows(embeddings, "embedding") == [
        ([i, 200 if i < 400 else 50],) for i in range(450)
    ]


def test_embedding_count_mismatch_fails_job(spark):
    with pytest.raises(Exception, match="returned 1 vectors for 2 texts"):
        embed(
            spark.range(2, numPartitions=1).selectExpr("string(id) AS text"),
            model=lambda _: [[1.0]],
        ).collect()


def test_rerun_after_failure_embeds_only_missing_chunks(spark, namespace):
    table = namespace.table(DOCUMENT_LAYER, "vectors")
    chunks = spark.range(30, numPartitions=3).selectExpr(
        "string(id) AS chunk_id", "string(id DIV 10) AS text"
    )

    def fail_on_last_partition(texts):
        return [[1 / (2 - int(text))] for text in texts]

    with pytest.raises(Exception, match="ZeroDivisionError"):
        append_embeddings(chunks, table, fail_on_last_partition, commit_bytes=1)
    missing_count = chunks.where("text = '2'").count()
    assert (
        append_embeddings(chunks, table, lambda texts: [[9.0]] * len(texts))
        == missing_count
    )
    assert table.read().count() == 30
    assert sorted_rows(table.read().select("text", "embedding").distinct()) == [
        ("0", [0.5]),
        ("1", [1]),
        ("2", [9]),
    ]


def test_invalid_responses_are_quarantined_once_with_reason(spark, namespace):
    calls = [
        (200, '{"data": [["1.5"]]}'),
        (429, "{}"),
        (200, "{}"),
        (200, '{"data": []}'),
        (200, '{"data": [["x"]]}'),
    ]
    responses = make_df(
        spark,
        EMBEDDING_RESPONSES.schema,
        [(n, at(1, 1), ["a"], *c) for n, c in enumerate(calls)],
    )
    vectors = namespace.table(DOCUMENT_LAYER, "vectors")
    quarantine = namespace.table("quarantine", "calls")
    for _ in range(2):
        unpack_responses(responses, vectors, quarantine)
    assert sorted_rows(vectors.read().drop("requested_ts")) == [("a", 0, [1.5])]
    reasons = ["failed call", "unknown format", "size mismatch", "bad number"]
    assert sorted_rows(quarantine.read(), "batch_id", "reason") == list(
        enumerate(reasons, start=1)
    )


def test_reruns_keep_latest_vector_and_allow_duplicate_json_keys(spark, namespace):
    vectors = namespace.table(DOCUMENT_LAYER, "vectors")
    quarantine = namespace.table("quarantine", "calls")
    for day in (2, 3, 1):
        response = (
            day,
            at(1, day),
            ["a"],
            200,
            f'{{"id": 1, "id": 2, "data": [[{day}]]}}',
        )
        unpack_responses(
            make_df(spark, EMBEDDING_RESPONSES.schema, [response]), vectors, quarantine
        )
    assert sorted_rows(get_latest_vectors(vectors)) == [("a", 3, [3.0])]
