import random

import pyarrow as pa
import pytest

from tallylog.llm import toxicity
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    edge_case_rows,
    random_text,
    make_docs_df,
    with_clashing_columns,
    with_insults,
)
from tests.rows import create_df

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    texts = [
        random_text(rng, rng.choice(["aa", "bb"]), rng.randint(3, 150)) for _ in labels
    ]
    texts = [
        with_insults(rng, text) if is_toxic else text
        for text, (_, is_toxic) in zip(texts, labels)
    ]
    labels += [(400, 1), (401, 1), (3, None), (None, 1), (999, 1), labels[0]]
    docs = with_clashing_columns(
        make_docs_df(spark, [*texts, None, "?!"]), "label", "toxic"
    )
    return toxicity.fit(docs, create_df(spark, labels, LABEL_SCHEMA), updates=60)


def score_texts(spark, network, texts):
    scored = toxicity.score(make_docs_df(spark, texts), network)
    return [row.toxicity for row in sorted(scored.collect())]


def test_generalizes_to_unseen_texts_and_suffixes(spark, network):
    rng = random.Random(1)
    clean_texts = [random_text(rng, "aa", rng.randint(3, 400)) for _ in range(60)]
    toxic_texts = [
        with_insults(rng, text, endings="yöq").upper() for text in clean_texts
    ]
    assert (
        max(score_texts(spark, network, clean_texts))
        < 0.5
        <= min(score_texts(spark, network, toxic_texts))
    )


@pytest.mark.parametrize("seed", range(3))
def test_learns_toxic_stem_with_common_syllables_from_few_examples(seed):
    rng = random.Random(3)

    def make_text(is_toxic, suffixes="aeiou"):
        # Every character 5-gram of the synthetic stem also occurs in non-toxic words.
        clean_text = (
            f"{random_text(rng, 'aa', 60)} kalodi salodu{rng.choice(suffixes)} "
        )
        insults = [f"kalodu{suffix}" for suffix in rng.sample(suffixes, 2 * is_toxic)]
        return clean_text + " ".join([*insults, random_text(rng, "aa", 20)])

    train_labels = [i < 6 for i in range(200)]
    network = toxicity.train(
        pa.array([make_text(label) for label in train_labels]),
        train_labels,
        16,
        60,
        seed,
    )
    test_labels = [i % 2 == 0 for i in range(40)]
    scores = network.predict(
        pa.array([make_text(label, "yqx") for label in test_labels])
    )
    assert (scores >= 0.5).tolist() == test_labels


def test_detects_toxicity_at_any_position_in_long_text(spark, network):
    words = random_text(random.Random(2), "bb", 20_000).split()
    positions = [
        0,
        toxicity.STRIDE_WORDS,
        toxicity.WINDOW_WORDS - 1,
        12_345,
        len(words),
    ]
    texts = [
        " ".join([*words[:pos], "grubnaxa florpeko", *words[pos:]]) for pos in positions
    ]
    clean_score, *toxic_scores = score_texts(spark, network, [" ".join(words), *texts])
    assert clean_score < 0.5 <= min(toxic_scores)


def test_scores_and_filters_edge_case_rows(spark, network):
    ids, texts = zip(*edge_case_rows("grubnaxa florpeko " * 10_000))
    docs = with_clashing_columns(make_docs_df(spark, texts, ids), "toxicity")
    rows = toxicity.score(docs, network).collect()
    assert_same_rows([row[:2] for row in rows], zip(ids, texts))
    assert all(0 <= row.toxicity <= 1 for row in rows)
    assert {row.toxicity for row in rows if not (row.text or "").strip()} == {0}

    non_toxic = toxicity.filter_non_toxic(docs, network)
    assert non_toxic.columns == docs.columns
    assert_same_rows(
        non_toxic.select("doc_id", "text"),
        [row[:2] for row in rows if row.toxicity < 0.5],
    )
    assert non_toxic.count() == len(rows) - 1


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_empty_or_single_class_labels_give_constant_prediction(spark, labels):
    network = toxicity.fit(
        make_docs_df(spark, ["ka lo"]), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert (score_texts(spark, network, ["mi ta"])[0] >= 0.5) == (labels == [(0, 1)])
    assert score_texts(spark, network, []) == []
