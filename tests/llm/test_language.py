import random

import pytest
from pyspark.sql import functions as F

from tallylog.llm import dataset, language, plans
from tallylog.llm.samples import labelled_sample
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    SYLLABLES,
    final_plan,
    edge_case_rows,
    random_text,
    make_docs_df,
    with_clashing_columns,
)
from tests.rows import create_df

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(0)
    langs = ["aa"] * 90 + ["bb", "cc"] * 9
    rows = [
        (doc_id, random_text(rng, lang, 60), lang) for doc_id, lang in enumerate(langs)
    ]
    rows += [
        (200, None, "aa"),
        (201, "", "dd"),
        (202, "ka lo", None),
        (None, "ka", "ee"),
        rows[0],
    ]
    return language.fit(create_df(spark, rows, SCHEMA), updates=60)


def test_identifies_language_of_unseen_texts(spark, network):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, lang, 5 + n), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    predictions = language.identify_language(
        create_df(spark, rows, SCHEMA), network
    ).collect()
    assert network.languages == ["aa", "bb", "cc"]
    assert all(
        row.lang_pred == row.lang and 0.8 < row.lang_score <= 1 for row in predictions
    )


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, network):
    rng = random.Random(2)
    prefix = random_text(rng, "aa", 2_000)
    body = random_text(rng, "bb", 20_000)
    docs_df = make_docs_df(spark, [None, prefix + body])
    assert (
        language.identify_language(docs_df, network)
        .filter("doc_id = 1")
        .first()
        .lang_pred
        == "bb"
    )

    spans = sorted(language.language_spans(docs_df, network).collect())
    assert [span.start for span in spans] == [0, *[span.end for span in spans[:-1]]]
    assert spans[-1].end == len((prefix + body).encode())
    prefix_lang_bytes = sum(
        span.end - span.start for span in spans if span.lang == "aa"
    )
    assert prefix_lang_bytes == pytest.approx(len(prefix), rel=0.1)


def test_handles_edge_case_rows(spark, network):
    ids, texts = zip(*edge_case_rows(random_text(random.Random(3), "cc", 30_000)))
    docs_df = with_clashing_columns(
        make_docs_df(spark, texts, ids), "LANG_PRED", "lang_score", "passes"
    )
    predictions_df = language.identify_language(docs_df, network)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "passes",
        "odd.na`me",
        "lang_pred",
        "lang_score",
    ]
    rows = predictions_df.collect()
    assert_same_rows([row[:2] for row in rows], zip(ids, texts))
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (row.lang_score > 0)

    filtered_df = language.filter_by_language(
        docs_df, network, min_score=0.9, languages=["cc"]
    )
    assert filtered_df.columns == docs_df.columns
    expected = [
        row[:2] for row in rows if row.lang_pred == "cc" and row.lang_score >= 0.9
    ]
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)


def test_handles_invalid_utf8(spark, network):
    # Synthetic text containing an invalid UTF-8 byte sequence.
    docs_df = spark.range(1).select(
        F.lit(b"kalo \xff\xc3 mita nori").cast("string").alias("text")
    )
    assert (
        language.identify_language(docs_df, network).select("lang_pred").first()[0]
        == "aa"
    )


def test_inference_evaluates_udf_once_without_shuffle(spark, network):
    predictions_df = language.identify_language(
        make_docs_df(spark, ["ka lo"]), network
    ).filter("lang_score > 0.5")
    plan = final_plan(predictions_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_training_set(spark):
    empty_df = create_df(spark, [], SCHEMA)
    network = language.fit(empty_df)
    docs_df = make_docs_df(spark, ["ka lo", "12"])
    assert language.identify_language(empty_df, network).collect() == []
    predictions_df = language.identify_language(docs_df, network).drop("text")
    assert_same_rows(predictions_df, [(0, "und", 0.0), (1, "und", 0.0)])
    assert_same_rows(language.filter_by_language(docs_df, network), [(0, "ka lo")])


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label = F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("label")
    docs_df = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text"), label
    )
    sample = labelled_sample(docs_df, docs_df, max_rows=200, max_bytes=10_000).toArrow()
    assert 150 <= len(sample) <= 200
    assert 70 <= sample["label"].to_pylist().count("rare") <= 130
    smaller_sample = labelled_sample(
        docs_df.repartition(3), docs_df.repartition(5), 200, 100
    ).toArrow()
    assert 97 < sum(map(len, smaller_sample["text"].to_pylist())) <= 100
    assert smaller_sample == sample[: len(smaller_sample)]


def test_held_out_accuracy_on_dataset(spark, medium_data):
    predictions_df = plans.document_languages(spark, medium_data).filter("held_out")
    joined_df = predictions_df.join(
        dataset.read_documents(spark, medium_data), "doc_id"
    )
    assert (
        joined_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.98
    )
