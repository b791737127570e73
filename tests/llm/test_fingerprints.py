import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylog.llm import fingerprints
from tallylog.llm.fingerprints import fingerprint, dice_similarity
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    final_plan,
    edge_case_rows,
    random_text,
    make_docs_df,
    with_clashing_columns,
)
from tests.rows import create_df


def plain_fingerprint(text):
    total = np.zeros(fingerprints.DIMENSIONS, np.int64)
    for paragraph in filter(None, re.split(r"\r?\n", text or "")):
        digest = b"".join(
            hashlib.sha512(f"{salt}{paragraph}".encode()).digest() for salt in "01"
        )
        total += 2 * np.array(list(digest)) - 255
    return total.astype(">u4").tobytes().hex()


def test_edge_cases_match_reference_implementation(spark):
    ids, texts = zip(*edge_case_rows(random_text(random.Random(0), "cc", 40_000)))
    docs_df = with_clashing_columns(
        make_docs_df(spark, texts, ids), "fingerprint", "x", "total"
    )
    result_df = fingerprints.with_fingerprint(docs_df)
    result_df = result_df.select("doc_id", fingerprints.to_hex(F.col("fingerprint")))
    assert_same_rows(result_df, zip(ids, map(plain_fingerprint, texts)))
    assert not re.search("Python|Arrow|Exchange", final_plan(result_df))


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nb", "b\r\n\na\nb\n", "a\nb", "a\nb\nb "]
    rows = sorted(fingerprints.with_fingerprint(make_docs_df(spark, texts)).collect())
    assert [row.fingerprint == rows[0].fingerprint for row in rows] == [
        True,
        True,
        False,
        False,
    ]


def test_incremental_update_needs_only_changed_paragraphs(spark):
    def apply_edit(original):
        return fingerprints.delete(
            fingerprints.insert(original, F.lit("new\nb")), F.lit("a")
        )

    def revert_edit(edited):
        return fingerprints.insert(
            fingerprints.delete(edited, F.lit("b\nnew")), F.lit("a")
        )

    max_int_fingerprint = F.array_repeat(F.lit(2**31 - 1), fingerprints.DIMENSIONS)
    checks_df = spark.range(1).select(
        apply_edit(fingerprint(F.lit("a\nb\nc"))) == fingerprint(F.lit("b\nnew\nb\nc")),
        revert_edit(apply_edit(max_int_fingerprint)) == max_int_fingerprint,
    )
    assert all(checks_df.first())


def test_combine_matches_fingerprint_of_all_paragraphs_in_group(spark):
    rows = [("x", "a\nb"), ("x", "c"), ("x", "c"), (None, None), (None, "d")]
    fingerprints_df = fingerprints.with_fingerprint(
        create_df(spark, rows, "source string, text string")
    )
    hex_col = fingerprints.to_hex(F.col("fingerprint"))
    assert_same_rows(
        fingerprints.combine(fingerprints_df, ["source"]).select("source", hex_col),
        [("x", plain_fingerprint("c\na\nc\nb")), (None, plain_fingerprint("d"))],
    )
    assert fingerprints.combine(fingerprints_df.limit(0)).select(hex_col).first()[
        0
    ] == plain_fingerprint("")


def test_dice_similarity_approximates_paragraph_overlap(spark):
    def make_text(start):
        return "\n".join(f"line {number}" for number in range(start, start + 40))

    pairs = [
        (1 - shift / 40, make_text(0), make_text(shift)) for shift in (0, 4, 20, 40)
    ]
    pairs += [(1.0, None, ""), (0.0, "", "text")]
    pairs_df = create_df(spark, pairs, "share double, one string, other string")
    similarity = dice_similarity(fingerprint(F.col("one")), fingerprint(F.col("other")))
    for expected, actual in pairs_df.select("share", similarity).collect():
        assert actual == pytest.approx(expected, abs=0.2)
        assert (actual == 1) == (expected == 1) and actual >= 0
