"""Pack documents into training sequences using shortest-pack-first (Krell et al., 2021).

Packing depends only on piece lengths, so it is solved on the length histogram, whose size is
bounded by the sequence length rather than the corpus size. The result is a small set of length
patterns with counts. Pieces are then joined to their slots by rank.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.llm import arrays
from tallylog.llm.encoding import shared_encoder
from tallylog.llm.ranges import with_prefix_sums
from tallylog.llm.tasks import (
    Batches,
    map_batches,
    sanitized_text,
    rebatch_by_text_size,
)
from tallylog.scratch import materialize

ID_BYTES = 4

Pattern = tuple[int, ...]

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split after every ``max_tokens`` tokens.

    Returns ``(doc_id, start, length, ids, doc_tokens)`` for each piece, with ``ids`` encoded as
    little-endian uint32. Null or empty text yields only ``end_id``, and duplicate rows yield
    duplicate pieces. Other columns are ignored, null ids are preserved, and empty input returns no
    rows. The tokenizer file is read on the driver and broadcast, so executors don't need a copy.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            ids, counts = shared_encoder(tokenizer_json.value).encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            counts = counts + 1
            doc_idx, starts, lengths = arrays.sliding_windows(
                counts, max_tokens, max_tokens
            )
            byte_offsets = (ID_BYTES * arrays.lengths_to_offsets(lengths)).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts - arrays.lengths_to_offsets(counts)[doc_idx],
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
                    "doc_tokens": counts[doc_idx],
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    return map_batches(texts, tokenize_batches, schema)


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Equal-length pieces are
    assigned in order of id and start, so the result is deterministic. Duplicate rows each get a
    slot. Existing ``sequence_id`` and ``offset`` columns are replaced. All other columns are
    preserved, so drop unneeded ones first to reduce shuffle size.
    """
    df = pieces.drop("sequence_id", "offset")
    df = materialize(
        df.select(F.struct("*").alias("piece"), "length", F.lit(1).alias("one"))
    )
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have from 1 to {max_tokens} tokens")

    # The broadcast size is bounded by max_tokens: each distinct length adds at most three patterns.
    slots = _build_slot_table(shortest_pack_first(histogram, max_tokens))
    slots = F.broadcast(pieces.sparkSession.createDataFrame(slots))
    ranked = with_prefix_sums(
        df, ["piece.doc_id", "piece.start"], {"rank": "one"}, ["length"]
    )
    assigned = ranked.join(slots, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(
    packed_pieces: DataFrame, max_tokens: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces with ``ids`` into ``(sequence_id, n_tokens, pieces, ids)`` rows.

    ``pieces`` records document boundaries for attention masks. ``ids`` is right-padded with
    ``pad_id`` to `padded_length`. Each aggregation group has at most ``max_tokens`` rows.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    num_bytes = (ID_BYTES * padded_length(F.col("n_tokens"), max_tokens)).cast("int")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        F.call_function(
            "rpad", ids, num_bytes, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
    )


def padded_length(n_tokens: Column, max_tokens: int) -> Column:
    """Return ``n_tokens`` if it is a power of two (no padding needed), otherwise ``max_tokens``."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(max_tokens)


def shortest_pack_first(
    histogram: Mapping[int, int], max_tokens: int
) -> Counter[Pattern]:
    """Pack a histogram of piece lengths and return the number of sequences per length pattern.

    Lengths are processed in descending order. Pieces go into the shortest existing packs while they
    fit, and then into new packs. Packs with the same pattern are extended in a single step.
    """
    heap: list[tuple[int, Pattern, int]] = []

    def push_packs(pattern: Pattern, count: int) -> None:
        if pattern and count:
            heapq.heappush(heap, (sum(pattern), pattern, count))

    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and heap and heap[0][0] + length <= max_tokens:
            _, pattern, count = heapq.heappop(heap)
            num_extended = min(count, remaining)
            push_packs((*pattern, length), num_extended)
            push_packs(pattern, count - num_extended)
            remaining -= num_extended
        # A new pack stays the shortest until it is full, so add as many pieces as will fit.
        per_pack = max_tokens // length
        push_packs((length,) * per_pack, remaining // per_pack)
        push_packs((length,) * (remaining % per_pack), 1)

    pattern_counts: Counter[Pattern] = Counter()
    for _, pattern, count in heap:
        pattern_counts[pattern] += count
    return pattern_counts


def _build_slot_table(pattern_counts: Mapping[Pattern, int]) -> pa.Table:
    """Map each length in each pattern to a piece rank range and its first sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, count in sorted(pattern_counts.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            copies = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += copies * count
            slots.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), _SLOT_COLUMNS)
