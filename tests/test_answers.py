"""Tests that answers are grounded in the retrieved passages. All questions and model responses are synthetic."""

import re
import uuid

from fundlake.operators.answering import CITATION_PATTERN, quoting_model
from fundlake.plans.search import answers
from tests.support.compare import sorted_rows, sql_frame
from tests.support.frames import make_df

HIT_SCHEMA = """question_id long, hit_rank int, chunk_id string, source_file string, source_path string,
    page_num long, chunk_text string"""


def answered(spark, texts, model, without_hits=()):
    """Answer each question using the same two passages. Question IDs in ``without_hits`` get no passages."""
    questions = make_df(
        spark, "question_id long, question string", list(enumerate(texts))
    )
    hits = [
        (question_id, rank, f"chunk {rank}", "a.pdf", "/a.pdf", 7, f"Passage {rank}.")
        for question_id in set(range(len(texts))).difference(without_hits)
        for rank in (2, 1)
    ]
    return answers.answer_questions(questions, make_df(spark, HIT_SCHEMA, hits), model)


def test_quoting_model_selects_sentences_with_highest_word_overlap():
    passages = [
        "Fees are low. See note [9].",
        "Bonds are calm!\n\nLeverage doubles\nthe risk. Fees are low.",
    ]
    assert quoting_model("Is LEVERAGE a risk for bonds?", passages) == (
        "Leverage doubles the risk. [2] Bonds are calm! [2] Fees are low. [1]"
    )


def test_returns_one_row_with_status_per_question(spark):
    def echo_model(question, passages):
        return question if question != "break" else 1 / 0

    texts = [
        "[2] and [1] and [2]",
        "[1] and [3]",
        "[0]",
        "[99999999999]",
        "no source",
        "break",
        " \n",
        None,
        "[1]",
    ]
    result = answered(spark, texts, echo_model, without_hits=[8])
    assert sorted_rows(
        result, "question_id", "status", "sources.chunk_id", "error"
    ) == [
        (0, "grounded", ["chunk 2", "chunk 1"], None),
        (1, "ungrounded", ["chunk 1"], None),
        (2, "ungrounded", [], None),
        (3, "ungrounded", [], None),
        (4, "ungrounded", [], None),
        (5, "failed", [], "ZeroDivisionError: division by zero"),
        (6, "no question", [], None),
        (7, "no question", [], None),
        (8, "no passages", [], None),
    ]


def test_duplicate_questions_share_one_model_call(spark):
    result = answered(
        spark,
        ["same"] * 20 + ["other"],
        lambda question, passages: f"{passages} {uuid.uuid4()}",
    )
    assert sorted_rows(result.groupBy("answer").count(), "count") == [(1,), (20,)]
    assert result.first().answer.startswith("['Passage 1.', 'Passage 2.']")


def test_answers_quote_and_cite_exact_top_k_passages(spark, data_dir):
    expected = sql_frame(data_dir, "FROM {{question_context_assembly}}").set_index(
        "question_id"
    )
    texts = (
        sql_frame(data_dir, "FROM {{usable_chunks}}").set_index("chunk_id").chunk_text
    )
    rows = answers.grounded_answer_generation(spark, data_dir).collect()
    assert sorted(row.question_id for row in rows) == sorted(expected.index)
    assert {row.model for row in rows} == {"quoting stand-in"}
    for row in rows:
        retrieved = list(expected.chunk_ids[row.question_id])
        answerable = bool((row.question or "").strip()) and any(
            texts[chunk_id].strip() for chunk_id in retrieved
        )
        assert (row.status == "grounded") == answerable
        quotes = re.findall(rf"\s*(.*?) {CITATION_PATTERN}", row.answer or "")
        assert {source.chunk_id for source in row.sources} == {
            retrieved[int(citation) - 1] for _, citation in quotes
        }
        assert all(
            quote in " ".join(texts[retrieved[int(citation) - 1]].split())
            for quote, citation in quotes
        )
