"""Retrieval-augmented answer generation with citation validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import strip
from fundlake.operators.answering import (
    CITATION_PATTERN,
    LanguageModel,
    quoting_model,
    generate_answers,
)
from fundlake.operators.balancing import core_count
from fundlake.operators.joins import lookup_join
from fundlake.plans.documents.store import DOCUMENT_LAYER
from fundlake.plans.search.retrieval import retrieve_passages, with_hits
from fundlake.runtime import materialize
from fundlake.sources.catalog import Namespace
from fundlake.sources.hosted_models import configured_language_model
from fundlake.sources.landing import LandingZone
from fundlake.sources.specs import QUESTIONS

ANSWER_TABLE = "answers"

STATUS_SQL = """
    CASE WHEN blank THEN 'no question'
         WHEN size(hits) = 0 THEN 'no passages'
         WHEN answer IS NULL THEN 'failed'
         WHEN size(cited) > 0 AND forall(cited, hit -> hit IS NOT NULL) THEN 'grounded'
         ELSE 'ungrounded' END AS status"""


def answer_questions(
    questions: DataFrame,
    hits: DataFrame,
    model: LanguageModel = quoting_model,
    max_concurrency: int | None = None,
) -> DataFrame:
    """Return one row per question with its ``status``, ``answer``, cited ``sources`` and any model ``error``.

    An answer is 'grounded' if it has at least one citation and cites only passages from its prompt. Duplicate
    questions with the same passages share one model call; blank questions and those without passages skip the call.
    ``max_concurrency`` limits how many tasks call the model at once and defaults to one per core.
    """
    with_context = with_hits(
        questions.select("question_id", "question"), hits
    ).withColumn("blank", strip("question") == "")
    prompt_id_sql = "if(blank OR size(hits) = 0, NULL, sha2(to_json(struct(question, hits.chunk_text)), 256))"
    with_context = materialize(
        with_context.withColumn("prompt_id", F.expr(prompt_id_sql))
    )

    prompts = with_context.where("prompt_id IS NOT NULL").selectExpr(
        "prompt_id", "question", "hits.chunk_text AS passages"
    )
    responses = generate_answers(
        prompts.distinct().repartition(
            max_concurrency or core_count(prompts), "prompt_id"
        ),
        model,
    )
    responses = materialize(responses.select("prompt_id", "answer", "error"))

    citation_numbers = F.array_distinct(
        F.regexp_extract_all("answer", F.lit(CITATION_PATTERN))
    )
    cited_hits = F.transform(
        citation_numbers, lambda number: F.get("hits", number.try_cast("int") - 1)
    )
    to_source_sql = "hit -> named_struct('chunk_id', hit.chunk_id, 'source_file', hit.source_file, 'page_num', hit.page_num)"
    sources_sql = f"coalesce(transform(array_compact(cited), {to_source_sql}), array()) AS sources"
    answers = lookup_join(with_context, responses, ["prompt_id"], "left").withColumn(
        "cited", cited_hits
    )
    return answers.selectExpr(
        "question_id", "question", STATUS_SQL, "answer", sources_sql, "error"
    )


def grounded_answer_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store answers with the session's language model, or the fallback model if none is configured."""
    model = configured_language_model(spark)
    answers = answer_questions(
        LandingZone(spark, data_dir).read(QUESTIONS),
        retrieve_passages(spark, data_dir),
        model,
    )
    table = Namespace.scratch(spark).table(DOCUMENT_LAYER, ANSWER_TABLE)
    return table.overwrite(
        answers.withColumn("model", F.lit(getattr(model, "name", "quoting stand-in")))
    )
