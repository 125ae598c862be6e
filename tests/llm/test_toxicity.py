"""Tests for the convolutional toxicity classifier. All insults in this file are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.llm import jobs
from fundlake.llm.convnet import BLOCK_WORDS, ConvNet, Tokens
from fundlake.llm.corpus import read_table
from fundlake.llm.toxicity import SampleLimits, ToxicityModel, calibrate_thresholds
from tests.llm.corpora import make_documents, random_prose
from tests.support.compare import sorted_rows
from tests.support.frames import make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"


def texts_with(phrases: list[str], count: int) -> list[str]:
    rng = random.Random(9)
    return [
        f"{random_prose(rng, 30)} {phrases[i % len(phrases)]} {random_prose(rng, 30)}"
        for i in range(count)
    ]


def test_job_is_accurate_and_ignores_held_out_labels_and_language(
    spark, corpus_dir, tmp_path
):
    labels = read_table(spark, corpus_dir, "labels")
    scores = jobs.toxicity_scores(spark, corpus_dir)
    rows = scores.join(labels, "doc_id", "left").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.toxic == label
                ]
            )
            >= min_recall
        )

    flipped = labels.join(scores, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, corpus_dir, "documents").withColumn("lang", F.lit("xx"))
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = dict(
        jobs.toxicity_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert rerun_scores == pytest.approx(
        {row.doc_id: row.score for row in rows}, abs=1e-5
    )


def test_wider_filters_detect_word_order_at_any_position():
    texts = texts_with(["turnip you", "you turnip"], 700)
    labels = np.arange(700) % 2
    net = ConvNet.train(Tokens.of(pa.array(texts)), labels, np.arange(500), seed=1)
    assert (
        np.mean(
            (net.probabilities(pa.array(texts[500:])).to_numpy() >= 0.5) == labels[500:]
        )
        >= 0.97
    )
    for offset in range(BLOCK_WORDS - 5, BLOCK_WORDS):
        assert (
            net.probabilities(pa.array(["ba " * offset + "“YOU, Turnip!”"]))[0].as_py()
            > 0.5
        )


def test_distinguishes_single_from_repeated_occurrences_at_any_distance():
    rng, labels = random.Random(4), np.arange(700) % 2

    def make_text(occurrences: int) -> str:
        return " ".join(
            random_prose(rng, 20) + " turnip" * (i < occurrences) for i in range(3)
        )

    texts = [make_text([0, 3, 0, 3, 1, 3][i % 6]) for i in range(700)]
    net = ConvNet.train(Tokens.of(pa.array(texts)), labels, np.arange(500), seed=1)
    assert (
        np.mean(
            (net.probabilities(pa.array(texts[500:])).to_numpy() >= 0.5) == labels[500:]
        )
        >= 0.97
    )
    block = "ba " * BLOCK_WORDS + "turnip "
    single_score, repeated_score = net.probabilities(
        pa.array([block, block * 3])
    ).to_pylist()
    assert single_score < 0.5 < repeated_score


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("shy", 0.305, 1),
        ("shy", 0.1, 0),
        ("loud", 0.9, 1),
        ("loud", 0.695, 0),
    ] * 20 + [(None, 0.05, 1)]
    thresholds = calibrate_thresholds(
        make_df(spark, "language string, score double, label int", rows)
    )
    assert sorted_rows(thresholds) == [(None, 0.5), ("loud", 0.7), ("shy", 0.3)]


def test_handles_edge_case_rows_and_labels_with_small_sample(spark, many_tasks):
    texts = [
        *texts_with(["", "", "nincompoop"], 600),
        None,
        "",
        "ba de " * 400_000 + "nincompoop",
    ]
    docs = make_documents(spark, texts).withColumn(
        "lang", F.expr("if(doc_id % 2 = 0, 'en', NULL)")
    )
    docs = docs.union(docs.where("doc_id = 0")).union(
        docs.where("doc_id = 0").withColumn("doc_id", F.lit(None))
    )
    labels = [(i, int(i % 3 == 2)) for i in range(450)] + [
        (2, 0),
        (3, None),
        (None, 1),
        (4, 7),
        (600, 0),
        (999, 1),
    ]
    model = ToxicityModel.fit(
        docs,
        make_df(spark, LABEL_SCHEMA, labels),
        SampleLimits(texts=120, text_bytes=30_000),
    )
    accepted_docs = model.drop_rejected(docs)
    assert accepted_docs.dtypes == docs.dtypes
    assert sorted_rows(accepted_docs, "doc_id") == [
        (None,),
        (0,),
        *((i,) for i in range(603) if i % 3 != 2),
    ]
    assert model.judge(docs).where("rejected AND score >= threshold").count() == 201


def test_duplicate_doc_ids_do_not_inflate_sample(spark, monkeypatch):
    sizes, of_many = [], Tokens.of_many
    monkeypatch.setattr(
        Tokens, "of_many", lambda texts: sizes.append(len(texts)) or of_many(texts)
    )
    docs = spark.range(900).selectExpr(
        "least(id, 1) AS doc_id", "concat('text ', id) AS text", "'en' AS lang"
    )
    ToxicityModel.fit(docs, make_df(spark, LABEL_SCHEMA, [(0, 0), (1, 1)]))
    assert sizes == [2]


@pytest.mark.parametrize(("texts", "marks"), [(["a", None], [(0, 1)]), ([], [])])
def test_rejects_nothing_when_a_class_is_missing(spark, texts, marks):
    docs = make_documents(spark, texts).withColumn("lang", F.lit("en"))
    assert ToxicityModel.fit(docs, make_df(spark, LABEL_SCHEMA, marks)).drop_rejected(
        docs
    ).count() == len(texts)
