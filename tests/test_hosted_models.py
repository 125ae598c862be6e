"""Tests for the hosted model clients. Endpoints, responses and the token are fake, and no network calls are made."""

import json
from types import SimpleNamespace

import pytest

from fundlake.operators.answering import quoting_model
from fundlake.operators.embedding import DEFAULT_MODEL, embed
from fundlake.plans.documents.embeddings import embed_with_endpoint
from fundlake.sources import hosted_models
from fundlake.sources.hosted_models import (
    Endpoint,
    HostedEmbeddingModel,
    HostedLanguageModel,
)
from fundlake.sources.specs import PAGES
from tests.support.compare import sorted_rows
from tests.support.frames import at, make_df


def scripted_endpoint(*responses):
    """Return a stub endpoint that serves the responses in order, and a list that records its requests."""
    requests, pending = [], iter(responses)

    def post(url, headers, payload):
        requests.append(json.loads(payload))
        return next(pending)

    return (
        Endpoint("https://model.example", retries=1, first_pause_seconds=0, post=post),
        requests,
    )


def length_embedding_endpoint(url, factor=1):
    """Return a stub endpoint that embeds each text as its length multiplied by `factor`."""

    def post(url, headers, payload):
        texts = json.loads(payload)["dataframe_split"]["data"]
        return (
            200,
            json.dumps(
                {"predictions": [[factor * len(text)] for (text,) in texts]}
            ).encode(),
        )

    return Endpoint(url, post=post)


def test_hosted_model_retries_when_rate_limited():
    endpoint, requests = scripted_endpoint(
        (429, b""), (200, b'{"outputs": [[0]], "data": [["1", 2]]}')
    )
    assert HostedEmbeddingModel(endpoint)(["text"]).tolist() == [[1.0, 2.0]]
    assert (
        requests
        == [{"dataframe_split": {"columns": ["input"], "data": [["text"]]}}] * 2
    )


@pytest.mark.parametrize(
    ("replies", "complaint"),
    [
        ([(401, b"")], "status 401"),
        ([(503, b""), (503, b"")], "status 503"),
        ([(200, b'{"vectors": [[1]]}')], "none of the keys"),
        ([(200, b'{"data": [[null]]}')], "finite numbers"),
    ],
)
def test_hosted_model_raises_on_failed_or_invalid_responses(replies, complaint):
    with pytest.raises((ConnectionError, ValueError), match=complaint):
        HostedEmbeddingModel(scripted_endpoint(*replies)[0])(["text"])


def test_hosted_model_is_called_from_executors(spark):
    texts = make_df(spark, "text string", [("ab",), ("",), (None,), ("abcd",)])
    model = HostedEmbeddingModel(length_embedding_endpoint("https://model.example"))
    assert sorted_rows(embed(texts, model=model)) == [("ab", [2.0]), ("abcd", [4.0])]


def test_chunks_are_embedded_once_into_a_table_per_endpoint(spark, namespace):
    rows = [
        ("a.pdf", "/a.pdf", page_num, text, at(1, 1))
        for page_num, text in enumerate(["ab", None, "abc"], start=1)
    ]
    pages = make_df(spark, PAGES.schema, rows)
    embed_with_endpoint(
        pages.where("page_num < 3"),
        namespace,
        length_embedding_endpoint("https://model.example/one"),
    )
    rerun_df = embed_with_endpoint(
        pages,
        namespace,
        length_embedding_endpoint("https://model.example/one?key=x", factor=10),
    )
    assert sorted_rows(rerun_df, "embedding", "model") == [
        ([2], "model.example/one"),
        ([30], "model.example/one"),
    ]
    other_model_df = embed_with_endpoint(
        pages,
        namespace,
        length_embedding_endpoint("https://model.example/two", factor=100),
    )
    assert sorted_rows(other_model_df, "embedding") == [([200],), ([300],)]


def test_embed_with_endpoint_excludes_superseded_chunks(spark, namespace):
    for month, text in enumerate(["old text", "new"], start=1):
        pages = make_df(
            spark, PAGES.schema, [("a.pdf", "/a.pdf", 1, text, at(month, 1))]
        )
        embedded = embed_with_endpoint(
            pages, namespace, length_embedding_endpoint("https://model.example")
        )
        assert sorted_rows(embedded, "chunk_text") == [(text,)]


def test_language_model_prompt_contains_numbered_passages():
    endpoint, requests = scripted_endpoint(
        (200, b'{"choices": [{"message": {"content": " It doubles. [2] "}}]}')
    )
    assert (
        HostedLanguageModel(endpoint)("What is leverage?", ["Fees.", "It doubles."])
        == "It doubles. [2]"
    )
    assert (
        requests[0]["messages"][-1]["content"]
        == "[1] Fees.\n\n[2] It doubles.\n\nQuestion: What is leverage?"
    )


def test_config_selects_hosted_or_fallback_models():
    unconfigured_session = SimpleNamespace(conf={})
    assert (
        hosted_models.configured_embedding_model(unconfigured_session) is DEFAULT_MODEL
    )
    assert (
        hosted_models.configured_language_model(unconfigured_session) is quoting_model
    )

    settings = {
        hosted_models.LANGUAGE_URL_SETTING: "https://model.example/a",
        hosted_models.TOKEN_SETTING: "made-up",
    }
    model = hosted_models.configured_language_model(SimpleNamespace(conf=settings))
    assert (model.name, model.endpoint.headers) == (
        "model.example/a",
        {"Authorization": "Bearer made-up"},
    )
    assert "made-up" not in repr(model)
