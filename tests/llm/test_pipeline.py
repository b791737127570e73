import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallylog.scratch import materialize
from tests.llm.corpus import (
    DOC_SCHEMA,
    SYLLABLES,
    random_text,
    with_clashing_columns,
    with_insults,
)
from tests.rows import create_df

CLEAN = range(240)
TOXIC = range(240, 300)
NO_LETTERS = range(300, 303)
COPIES = range(303, 306)


def write_dataset(folder, docs, labelled_ids):
    docs.write.parquet(f"{folder}/documents.parquet")
    toxic = pa.array([doc_id in TOXIC for doc_id in labelled_ids], pa.bool_()).cast(
        pa.int32()
    )
    labels = pa.table({"doc_id": pa.array(labelled_ids, pa.int64()), "toxic": toxic})
    pq.write_table(labels, folder / "labels.parquet")
    return str(folder)


def test_each_stage_produces_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    langs = rng.choices(list(SYLLABLES), k=306)
    texts = [
        random_text(rng, langs[n], rng.randint(20, 120) if n else 20_000)
        for n in [*CLEAN, *TOXIC]
    ]
    texts = [
        with_insults(rng, text) if n in TOXIC else text for n, text in enumerate(texts)
    ]
    texts += [
        None,
        "",
        "12 + 34",
        texts[1],
        texts[1].replace(" ", "  "),
        texts[0] + " ka",
    ]
    langs[303:] = [None] * 3
    sources = rng.choices(["web", "books", None], k=306)
    rows = [(n, text, langs[n], sources[n], None) for n, text in enumerate(texts)]
    rows += [rows[2], (None, random_text(rng, "aa", 50), "aa", "web", None)]
    docs = with_clashing_columns(
        create_df(spark, rows, DOC_SCHEMA), "toxicity", "fingerprint", "size"
    )
    folder = write_dataset(
        tmp_path, docs, [doc_id for doc_id in range(300) if doc_id % 4]
    )

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, folder))
        )

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    non_toxic, lang_identified, deduplicated, mixed, packed = (
        result.collect() for result in results
    )
    assert {row.doc_id for row in non_toxic} == {*CLEAN, *NO_LETTERS, *COPIES, None}
    assert {row.doc_id for row in lang_identified} == {*CLEAN, *COPIES, None}
    assert {row.doc_id for row in deduplicated} == {*CLEAN, None} and len(
        deduplicated
    ) == len(CLEAN) + 1
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    first_chunk_doc_ids = [str(row.doc_id) for row in packed if row.start == 0]
    assert sorted(first_chunk_doc_ids) == sorted(str(row.doc_id) for row in mixed)


def test_empty_dataset_returns_no_rows(spark, tmp_path):
    folder = write_dataset(tmp_path, create_df(spark, [], DOC_SCHEMA), [])
    assert corpus_pipeline.run(spark, folder).collect() == []
