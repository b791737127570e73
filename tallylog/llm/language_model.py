"""Score documents with a GRU language model trained on the whole corpus.

A text is tokenized into ASCII-lowercased words plus one end token. The network predicts the most
frequent words and one rare-word symbol that covers all others. That symbol's probability is
distributed by add-one counts over the full vocabulary (the shortlist method of Schwenk, 2007), so
the model covers the same events as the add-one unigram baseline reported alongside it.

Training uses iterative parameter mixing (McDonald et al., 2010): each task trains a local copy on
its own partition, and the copies are averaged.
"""

from dataclasses import dataclass, replace
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.llm import arrays, neural
from tallylog.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    sanitized_text,
    rebatch_by_text_size,
)
from tallylog.llm.word_network import END_TOKEN_ID, WordNetwork
from tallylog.operators.joins import join_lookup
from tallylog.scratch import materialize

_RARE = END_TOKEN_ID + 1
_FIRST_WORD = END_TOKEN_ID + 2
_TRAINING_CHUNK_BYTES = 2 * CHUNK_BYTES
_UPDATES_PER_CHUNK = 80
_MAX_COMMON_WORD_BYTES = 64
_WEIGHT_BLOCKS = 256


@dataclass(frozen=True)
class Lexicon:
    """The top words and their counts, by frequency. The first ``shortlist`` have own symbol ids."""

    words: pa.Array
    counts: np.ndarray
    shortlist: int

    def head(self) -> "Lexicon":
        """Return the lexicon truncated to the shortlist, which is all that training needs."""
        indices = np.arange(self.shortlist)
        return Lexicon(self.words.take(indices), self.counts[indices], self.shortlist)

    def symbols(self, word_indices: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Map lexicon indices to symbols, with an end token after each text's ``lengths`` words."""
        symbols = np.where(
            word_indices < self.shortlist, word_indices + _FIRST_WORD, _RARE
        )
        return np.insert(symbols, np.cumsum(lengths), END_TOKEN_ID).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """A network and the word counts of its training corpus.

    ``counts`` has ``(word, count)`` for every word and stays distributed. ``tokens`` and ``types``
    are the total and distinct token counts. ``texts`` is the number of end tokens, one per text.
    """

    counts: DataFrame
    tokens: int
    types: int
    texts: int
    lexicon: Lexicon
    network: WordNetwork | None = None

    def symbol_counts(self) -> np.ndarray:
        """Return each symbol's add-one smoothed count.

        The rare-word symbol gets the remaining mass, including one unseen word.
        """
        shortlist_counts = self.lexicon.counts[: self.lexicon.shortlist] + 1
        rare_count = max(
            self.tokens + self.types - self.texts - shortlist_counts.sum(), 1
        )
        return np.concatenate([[self.texts + 1, rare_count], shortlist_counts])


def fit(
    docs: DataFrame,
    shortlist: int = 8192,
    classes: int = 64,
    units: int = 16,
    mixes: int = 3,
    lexicon_words: int = 2**18,
    seed: int = 0,
) -> LanguageModel:
    """Count the words in ``docs`` and train the network for one epoch over all tokens.

    Documents are hashed into ``mixes`` shards, and the per-task models are averaged after each
    shard, so the weights depend slightly on partitioning. At most ``lexicon_words`` word counts are
    broadcast; `score` joins the rest, so this limit doesn't affect results as long as it exceeds
    the shortlist. Null texts are treated as empty, and duplicate rows are counted each time.
    """
    texts = docs.select(sanitized_text())
    partial_counts = map_batches(texts, _count_words, "word string, count bigint")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_end = F.col("word") == ""
    totals = counts.agg(
        F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
    ).first()
    lexicon = _build_lexicon(counts.filter(~is_end), lexicon_words, shortlist)
    model = LanguageModel(counts, *(total or 0 for total in totals), lexicon)

    network = WordNetwork.from_counts(model.symbol_counts(), classes, units, seed)
    for shard_idx, learning_rate in enumerate(np.geomspace(0.03, 0.01, mixes).tolist()):
        shard = docs.filter(F.pmod(F.xxhash64("text"), F.lit(mixes)) == shard_idx)
        network = _train_and_average(
            shard.select(sanitized_text()), lexicon.head(), network, learning_rate
        )
    return replace(model, network=network)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, returning ``(doc_id, n_tokens, n_known, base_score, score)``.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` under
    the add-one unigram baseline. ``n_known`` counts the tokens seen in training. A null or empty
    text is a single end token. Duplicate rows and null ids each get their own result; other columns
    are ignored. A long text is scored as one continuous sequence. Empty input gives empty output.
    """
    # The broadcast size is bounded by the lexicon_words, shortlist and units arguments of `fit`.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.network)
    )
    n_end_tokens = model.texts
    rare_mass = int(model.symbol_counts()[_RARE])

    def score_partition(batches: Batches) -> Batches:
        lexicon, network = broadcast_model.value
        log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
        rare_mask = np.where(np.arange(len(log_counts)) < lexicon.shortlist, 0, 1)
        rare_log_probs = rare_mask * (log_counts - log10(rare_mass))
        for batch in rebatch_by_text_size(batches, _TRAINING_CHUNK_BYTES):
            words, lengths = _words(batch["text"])
            word_indices = arrays.lookup_indices(words, lexicon.words)
            is_oov = word_indices == len(lexicon.words)
            n_oov = arrays.segment_sums(is_oov, lengths)
            log_probs = network.log_likelihoods(
                lexicon.symbols(word_indices, lengths), lengths + 1
            ) / log(10)
            oov_words = pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(n_oov), words.filter(is_oov)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths + 1,
                    "n_known": lengths - n_oov + (n_end_tokens > 0),
                    "log_counts": arrays.segment_sums(log_counts[word_indices], lengths)
                    + log10(n_end_tokens + 1),
                    "score": log_probs
                    + arrays.segment_sums(rare_log_probs[word_indices], lengths),
                    "others": oov_words,
                }
            )

    schema = (
        "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, "
        "others array<string>"
    )
    partial_scores = map_batches(
        docs.select(F.col("doc_id").cast("bigint"), sanitized_text()),
        score_partition,
        schema,
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    # Words outside the lexicon were scored as unseen. Join their counts to correct the scores.
    oov_words = partial_scores.select("row", F.explode("others").alias("word"))
    corrections = join_lookup(oov_words, model.counts, ["word"]).groupBy("row")
    corrections = corrections.agg(
        F.count("*").alias("n_seen"), F.sum(F.log10(F.col("count") + 1)).alias("gain")
    )
    gain = F.zeroifnull("gain")
    log_mass = log10(model.tokens + model.types + 1)
    return partial_scores.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_seen")).alias("n_known"),
        (F.col("log_counts") + gain - F.col("n_tokens") * log_mass).alias("base_score"),
        (F.col("score") + gain).alias("score"),
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return arrays.split_words(pc.ascii_lower(texts))


def _count_words(batches: Batches) -> Batches:
    """Yield partial word counts, using the empty string for the end token."""
    for batch in rebatch_by_text_size(batches, 2 * _TRAINING_CHUNK_BYTES):
        word_counts = pc.value_counts(_words(batch["text"])[0])
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])
        yield pa.record_batch(
            {"word": pa.array([""], batch["text"].type), "count": [len(batch)]}
        )


def _build_lexicon(counts: DataFrame, max_words: int, shortlist: int) -> Lexicon:
    """Select words by the lowest count threshold that fits ``max_words``, avoiding a full sort."""
    short_words = counts.filter(F.octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    histogram = short_words.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(F.desc("count")).limit(max_words + 1).toArrow()
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > max_words
    ]
    top_words = short_words.filter(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    words = top_words["word"].combine_chunks()
    return Lexicon(words, top_words["count"].to_numpy(), min(shortlist, len(words)))


def _train_and_average(
    texts: DataFrame, lexicon: Lexicon, network: WordNetwork, learning_rate: float
) -> WordNetwork:
    """Train a copy of the network per partition and average the copies, weighted by token count."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast((lexicon, network))

    def train_partition(batches: Batches) -> Batches:
        lexicon, initial_network = broadcast_model.value
        local_network = replace(
            initial_network,
            weights={
                name: array.copy() for name, array in initial_network.weights.items()
            },
        )
        optimizer = neural.Adam(local_network.weights)
        n_tokens = 0
        for batch in rebatch_by_text_size(batches, _TRAINING_CHUNK_BYTES):
            words, lengths = _words(batch["text"])
            symbols = lexicon.symbols(
                arrays.lookup_indices(words, lexicon.words), lengths
            )
            local_network.learn(symbols, optimizer, learning_rate, _UPDATES_PER_CHUNK)
            n_tokens += len(symbols)
        if n_tokens:
            # The trailing 1 sums to the total token count, the denominator of the weighted average.
            flat_weights = np.concatenate(
                [*(array.ravel() for array in local_network.weights.values()), [1.0]]
            )
            yield _blocks_to_batch(
                dict(enumerate(np.array_split(n_tokens * flat_weights, _WEIGHT_BLOCKS)))
            )

    schema = "block int, values array<double>"
    block_sums = map_batches(
        map_batches(texts, train_partition, schema).repartition("block"),
        _sum_weight_blocks,
        schema,
    )
    totals = (
        block_sums.toArrow()
        .sort_by("block")["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    broadcast_model.unpersist()
    if not len(totals):
        return network
    sizes = [array.size for array in network.weights.values()]
    means = np.split((totals / totals[-1]).astype(np.float32), np.cumsum(sizes))
    weights_and_means = zip(network.weights.items(), means)
    return replace(
        network,
        weights={
            name: mean.reshape(old.shape) for (name, old), mean in weights_and_means
        },
    )


def _sum_weight_blocks(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, values in zip(batch["block"].to_pylist(), batch["values"]):
            totals[block] = totals.get(block, 0) + values.values.to_numpy()
    yield _blocks_to_batch(totals)


def _blocks_to_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array(list(blocks.values()), pa.list_(pa.float64()))
    return pa.record_batch(
        {"block": pa.array(list(blocks), pa.int32()), "values": values}
    )
