"""End-to-end ``plan(spark, data_dir)`` jobs that run each corpus operator on a full table."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.llm import (
    dataset,
    fingerprints,
    language,
    language_model,
    mixing,
    nearest,
    packing,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)

MIX_RECIPE = mixing.Recipe(weights=(5, 2, 1), scale=1.5, max_epochs=2)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SEQUENCE_TOKENS, END_ID = 2048, 1
QUERY_EVERY, MATCHES_PER_QUERY = 50, 5
URL_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]

# File names relative to the directory set in the TOKENIZER_DIR environment variable.
BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"

# DuckDB reference queries used to validate the corresponding Spark jobs.
BEST_MATCHES_SQL = (files(__package__) / "sql/best_matches.sql").read_text()
URL_VERDICTS_SQL = (files(__package__) / "sql/url_verdicts.sql").read_text()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, holding out a fifth from training."""
    docs = dataset.read_documents(spark, data_dir)
    predictions = language.identify_language(docs, train_language_network(docs))
    return predictions.select(
        "doc_id", _is_test_fold(), "lang_pred", F.col("lang_score").alias("score")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's paragraph fingerprint as a hex string."""
    fingerprinted = fingerprints.with_fingerprint(
        dataset.read_documents(spark, data_dir)
    )
    return fingerprinted.select(
        "doc_id", fingerprints.to_hex(F.col("fingerprint")).alias("fingerprint")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under recurrent and unigram language models.

    One seventh of the documents is held out, and both models are trained on the rest.
    """
    docs = dataset.read_documents(spark, data_dir)
    is_held_out = dataset.held_out(folds=7, fold=2)
    model = language_model.fit(docs.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document token and pre-token counts and log probability with a 32k vocabulary."""
    vocabulary = token_counts.Vocabulary.from_sentencepiece(tokenizer_path(PIECES_FILE))
    counts = token_counts.count_tokens(
        dataset.read_documents(spark, data_dir), vocabulary
    )
    return counts.select("doc_id", "n_tokens", "n_pretokens", "log_prob")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels."""
    docs = dataset.read_documents(spark, data_dir)
    scored = toxicity.score(
        docs, train_toxicity_network(docs, dataset.read_labels(spark, data_dir))
    )
    score = F.col("toxicity")
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_test_fold(), score.alias("score"), predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the `MIX_RECIPE` data mixture."""
    return mixing.plan(dataset.read_documents(spark, data_dir), MIX_RECIPE)


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches by inner product for every 50th embedding, excluding self-matches."""
    vectors = nearest.quantize(dataset.read_embeddings(spark, data_dir))
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest.top_k(vectors, queries, MATCHES_PER_QUERY)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and the minimum id in its near-duplicate group."""
    docs = dataset.read_documents(spark, data_dir)
    groups = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by `URL_RULES`. Unmatched pages are allowed."""
    pages = dataset.read_pages(spark, data_dir).select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.build_rule_table(spark, URL_RULES)
    ).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the `sequence_layout` for all documents."""
    return sequence_layout(dataset.read_documents(spark, data_dir))


def train_language_network(docs: DataFrame) -> language.LanguageNetwork:
    """Train a language identifier on the documents outside the test fold."""
    return language.fit(docs.filter(~_is_test_fold()))


def train_toxicity_network(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityNetwork:
    """Train a toxicity classifier on the labels outside the test fold."""
    return toxicity.fit(docs, labels.filter(~_is_test_fold()))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the 2,048-token sequences and the CRC-32 of its token ids."""
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path(BPE_FILE), SEQUENCE_TOKENS, END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    piece_metadata = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_pieces(piece_metadata, SEQUENCE_TOKENS)


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _is_test_fold() -> Column:
    return dataset.held_out(folds=5, fold=0)
