"""Answer generation from retrieved passages using a pluggable language model."""

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A model takes a question and passages, most relevant first, and returns an answer citing them as [1], [2], etc.
# It is pickled and called on the executors.
LanguageModel = Callable[[str, list[str]], str]

CITATION_PATTERN = r"\[([0-9]+)\]"
QUOTED_SENTENCES = 3


def quoting_model(question: str, passages: list[str]) -> str:
    """Quote the sentences with the highest word overlap with the question, as a stand-in for a language model."""

    def tokenize(text: str) -> set[str]:
        return set(re.findall(r"\w+", text.casefold()))

    citations: dict[str, int] = {}
    for number, passage in enumerate(passages, start=1):
        for sentence in re.split(
            r"(?<=[.!?])\s+|\n\s*\n", re.sub(CITATION_PATTERN, "", passage)
        ):
            citations.setdefault(" ".join(sentence.split()), number)
    question_tokens = tokenize(question)
    ranked = sorted(
        filter(None, citations),
        key=lambda sentence: -len(question_tokens & tokenize(sentence)),
    )
    return " ".join(
        f"{sentence} [{citations[sentence]}]" for sentence in ranked[:QUOTED_SENTENCES]
    )


def generate_answers(
    prompts: DataFrame, model: LanguageModel = quoting_model
) -> DataFrame:
    """Call the model on each row's ``question`` and ``passages``, adding its ``answer`` or the ``error`` it raised.

    A failed call does not affect other rows. Materialize the result before reuse, as every evaluation calls the model.
    """

    def call_model(question: str, passages: list[str]) -> dict:
        try:
            return {"answer": model(question, passages)}
        except Exception as error:
            return {"error": f"{type(error).__name__}: {error}"}

    @F.arrow_udf("struct<answer: string, error: string>")
    def answer_udf(questions: pa.Array, passages: pa.Array) -> pa.Array:
        response_type = pa.struct({"answer": pa.string(), "error": pa.string()})
        return pa.array(
            map(call_model, questions.to_pylist(), passages.to_pylist()), response_type
        )

    responses = prompts.withColumn(
        "_reply", answer_udf.asNondeterministic()("question", "passages")
    )
    return responses.select(*prompts.columns, "_reply.*")
