"""End-to-end tests for the corpus pipeline, from documents to tokens."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from fundlake.llm.pieces import decode_pieces
from fundlake.runtime import CHECKPOINT_SETTING, materialize, removing_steps
from tests.llm.corpora import random_prose, with_clashing_columns
from tests.support.compare import assert_same_rows
from tests.support.frames import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_folder(spark, data_dir, rows, labels):
    with_clashing_columns(make_df(spark, SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    # The insult is a synthetic toxicity marker for this test.
    texts = [random_prose(rng, 200) + " nincompoop" * (i % 5 == 0) for i in range(300)]
    texts += [texts[1].replace(" ", "\n"), texts[2] + " more", None, ""]
    rows = [
        (i, text, ["en", None][i % 2], ["a", "b", None][i % 3], None)
        for i, text in enumerate(texts)
    ]
    rows += [rows[3], (None, *rows[4][1:])]
    data_dir = write_folder(
        spark, tmp_path, rows, [(i, int(i % 5 == 0)) for i in range(200)]
    )

    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = results[name] = materialize(stage(spark, docs, data_dir))

    def get_doc_ids(stage_name):
        return sorted(
            -1 if row.doc_id is None else row.doc_id
            for row in results[stage_name].collect()
        )

    clean_ids = [i for i in range(300) if i % 5]
    assert get_doc_ids("toxicity") == sorted([-1, 3, *clean_ids, 300, 301, 302, 303])
    assert get_doc_ids("exact_dedup") == [*clean_ids, 301, 302]
    assert get_doc_ids("near_dedup") == [*clean_ids, 302]
    mixed = results["source_mixing"].collect()
    total_words = sum(len(texts[i].split()) for i in clean_ids)
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        sampled_words = sum(
            len(row.text.split()) for row in mixed if row.source == source
        )
        assert sampled_words == pytest.approx(total_words * weight / 6, abs=0.5)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert_same_rows(
        decode_pieces(docs).select("doc_id", "text"),
        results["source_mixing"].select("doc_id", "text"),
    )


def test_empty_input_returns_no_tokens_and_retains_only_stage_checkpoints(
    spark, tmp_path
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/step-*"))
    with removing_steps(spark):
        result = corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], []))
        assert "token_ids" in result.columns and result.collect() == []
        assert len(set(checkpoint_dir.glob("*/step-*")) - existing_checkpoints) == len(
            corpus_pipeline.STAGES
        )
    assert set(checkpoint_dir.glob("*/step-*")) == existing_checkpoints
