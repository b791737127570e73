import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallylog.llm import dataset, plans, token_counts
from tallylog.llm.token_counts import Vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    edge_case_rows,
    random_text,
    make_docs_df,
    with_clashing_columns,
)

PIECES = {
    " ": -3.0,
    "  ": -4.0,
    " ka": -2.0,
    "lo": -2.5,
    " kalo": -4.5,
    "xx": -1.0,
    "é": -1.5,
}


def viterbi(text, pieces):
    """Return the token count and score of the best full-text segmentation, without using a trie."""
    data, scores = text.encode(), {
        piece.encode(): score for piece, score in pieces.items()
    }
    scores = {
        bytes([byte]): min(pieces.values(), default=0) - 10.0 for byte in range(256)
    } | scores
    best = [(0.0, 0)]
    for end in range(1, len(data) + 1):
        starts = [
            start for start in range(max(end - 8, 0), end) if data[start:end] in scores
        ]
        best.append(
            max((best[s][0] + scores[data[s:end]], best[s][1] - 1) for s in starts)
        )
    return -best[-1][1], best[-1][0]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1).map(float)
    ),
    st.lists(st.text("abcé", max_size=12), max_size=20),
)
def test_trie_segmentation_matches_viterbi_for_each_word(pieces, words):
    counts, scores = token_counts.segment_words(
        pa.array(words, pa.string()), Vocabulary.of(pieces)
    )
    assert list(zip(counts, scores)) == [viterbi(word, pieces) for word in words]


def test_common_prefixes_share_trie_nodes():
    levels = token_counts.trie_levels(pa.array(["tea", "team", "ten", "to"]))
    assert [len(parents) for parents, *_ in levels] == [1, 2, 2, 1]


def test_edge_case_rows_match_full_text_segmentation(spark):
    ids, texts = zip(*edge_case_rows(random_text(random.Random(0), "aa", 10_000) + " "))
    # Runs that exceed the maximum pre-token length are tested separately.
    texts = [text and re.sub(r"([^ ]{200})[^ ]+", r"\1", text) for text in texts]
    docs = with_clashing_columns(make_docs_df(spark, texts, ids), "n_tokens")
    actual = token_counts.count_tokens(docs, Vocabulary.of(PIECES))
    expected = [
        (n, *viterbi(f" {text}" if text else "", PIECES)) for n, text in zip(ids, texts)
    ]
    assert_same_rows(actual.select("doc_id", "n_tokens", "log_prob"), expected)
    assert token_counts.count_tokens(docs.limit(0), Vocabulary.of({})).collect() == []


def test_long_run_is_split_on_character_boundaries_and_fully_counted(spark):
    docs = make_docs_df(spark, ["é" * 500_000])
    row = token_counts.count_tokens(docs, Vocabulary.of(PIECES)).first()
    assert (row.n_tokens, row.n_pretokens) == (500_001, 977)


def test_token_counts_approximate_sentencepiece(spark, small_data):
    tokenizer = SentencePieceProcessor(
        model_file=plans.tokenizer_path(plans.PIECES_FILE)
    )
    texts = [row.text for row in dataset.read_documents(spark, small_data).collect()]
    total = sum(
        row.n_tokens for row in plans.document_token_counts(spark, small_data).collect()
    )
    assert total == pytest.approx(sum(map(len, tokenizer.encode(texts))), rel=0.05)
