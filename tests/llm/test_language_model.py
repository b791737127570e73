import random
from collections import Counter
from math import log10

import pytest

from tallylog.llm import language_model
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    edge_case_rows,
    random_text,
    make_docs_df,
    with_clashing_columns,
)


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def unigram_scores(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in reference_tokenize(text)]
        score = sum(log10((count + 1) / smoothed_total) for count in token_counts)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def test_counts_are_exact_for_edge_cases_and_out_of_lexicon_words(spark):
    rng = random.Random(0)
    rows = edge_case_rows(random_text(rng, "bb", 8_000))
    ids, texts = zip(*rows)
    train_texts = [*texts[:8], texts[3], random_text(rng, "bb", 500)]
    model = language_model.fit(
        make_docs_df(spark, train_texts), shortlist=5, lexicon_words=20, mixes=1
    )
    docs_df = with_clashing_columns(
        make_docs_df(spark, texts, ids), "word", "count", "row", "score"
    )
    scored_rows = language_model.score(docs_df, model).collect()
    assert 5 < len(model.lexicon.words) <= 20 < model.types
    assert_same_rows(
        [row[:4] for row in scored_rows], unigram_scores(train_texts, rows)
    )
    assert all(-1e6 < row.score < 0 for row in scored_rows)


def test_model_learns_word_order_and_probabilities_are_normalized(spark):
    # Synthetic corpus of two sentence templates, each followed by one rare word.
    suffix_counts = {f"rare{number}": 1 + number % 3 for number in range(150)}
    sentences = [
        f"{prefix} {suffix}"
        for prefix in ("a b c d", "d c b a")
        for suffix in suffix_counts
    ]
    train_texts = [
        text for text in sentences for _ in range(suffix_counts[text.split()[-1]])
    ]
    random.Random(1).shuffle(train_texts)
    model = language_model.fit(
        make_docs_df(spark, train_texts), shortlist=4, classes=3, lexicon_words=60
    )

    scored_df = language_model.score(
        make_docs_df(spark, [*sentences, "b a d c rare0"]), model
    )
    *seen_rows, scrambled_row = sorted(scored_df.collect())

    assert 0.9 < sum(10**row.score for row in seen_rows) <= 1
    assert all(row.score > row.base_score + 3 for row in seen_rows)
    assert scrambled_row.score < scrambled_row.base_score
    assert seen_rows[2].score - seen_rows[0].score == pytest.approx(
        log10((6 + 1) / (2 + 1)), abs=1e-4
    )


def test_handles_empty_corpus(spark):
    model = language_model.fit(make_docs_df(spark, []), mixes=1)
    assert language_model.score(make_docs_df(spark, []), model).collect() == []
    (row,) = language_model.score(make_docs_df(spark, ["a b"]), model).collect()
    assert tuple(row) == pytest.approx((0, 3, 0, 0, 3 * log10(0.5)))
