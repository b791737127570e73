import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylog.llm import dataset, encoding, packing, plans
from tests.llm.corpus import (
    edge_case_rows,
    random_text,
    make_docs_df,
    with_clashing_columns,
)

EDGE_CASE_CHARS = [*" \n\t\r'.<|7aé  \u0085　\x1c🐌语"]
EDGE_CASE_CHARS += ["  ", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return plans.tokenizer_path(plans.BPE_FILE)


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], False, False
    )
    return [encoded.ids for encoded in encodings]


@pytest.mark.parametrize("name", [plans.BPE_FILE, "word_bpe_49k.json"])
def test_memoized_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 200_000)
    path = plans.tokenizer_path(name)
    rng = random.Random(0)
    encoder = encoding.Encoder(Path(path).read_text())
    for batch_size in (3000, 3000, 0, 1, 3000):
        texts = [
            "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(12)))
            for _ in range(batch_size)
        ]
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        actual = [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]]
        assert actual == reference_token_ids(path, texts)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_shortest_pack_first_matches_sequential_packing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        shortest = min(packs, key=lambda pack: (sum(pack), pack), default=[24])
        if sum(shortest) + length <= 24:
            shortest.append(length)
        else:
            packs.append([length])
    patterns = packing.shortest_pack_first(histogram, 24)
    assert patterns == Counter(map(tuple, packs))
    assert len(patterns) <= 3 * len(histogram)


def test_packing_round_trips_edge_case_rows(spark, path):
    rng = random.Random(1)
    rows = [
        *edge_case_rows(random_text(rng, "cc", 3_000)),
        *[(50, "a row that floods the table")] * 300,
    ]
    rows += [
        (100 + number, random_text(rng, "aa", number % 30)) for number in range(200)
    ]
    ids, texts = zip(*rows)
    docs_df = with_clashing_columns(make_docs_df(spark, texts, ids), "ids", "length")
    pieces_df = packing.tokenize_and_split(docs_df, path, 48, end_id=1)
    pieces_df = with_clashing_columns(pieces_df, "rank", "piece", "offset")

    sequences = packing.assemble_sequences(
        packing.pack_pieces(pieces_df, 48), 48, pad_id=7
    ).collect()

    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    unpacked = Counter()
    for row in sequences:
        tokens, offset = np.frombuffer(row.ids, "<u4").tolist(), 0
        for piece in row.pieces:
            assert piece.offset == offset
            offset += piece.length
            unpacked[piece.doc_id, piece.start, *tokens[piece.offset : offset]] += 1
        assert offset == row.n_tokens
        assert tokens[offset:] == (
            [] if offset.bit_count() == 1 else [7] * (48 - offset)
        )
    assert unpacked == Counter(
        (doc_id, start, *[*tokens, 1][start : start + 48])
        for doc_id, tokens in zip(ids, reference_token_ids(path, texts))
        for start in range(0, len(tokens) + 1, 48)
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark, path):
    pieces_df = packing.tokenize_and_split(
        make_docs_df(spark, ["some five or six tokens"]), path, 8, 1
    )
    assert (
        packing.assemble_sequences(
            packing.pack_pieces(pieces_df.limit(0), 8), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 4"):
        packing.pack_pieces(pieces_df, 4)


def test_packs_dataset_with_low_padding_overhead(spark, medium_data, path):
    ids, texts = zip(
        *dataset.read_documents(spark, medium_data).select("doc_id", "text").collect()
    )
    tokens_by_doc = {
        doc_id: np.array([*tokens, 1], "<u4")
        for doc_id, tokens in zip(ids, reference_token_ids(path, texts))
    }
    sequence_lengths = defaultdict(int)
    for piece in plans.packed_pieces(spark, medium_data).orderBy("offset").collect():
        tokens = tokens_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(tokens),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 2048
