"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last preserve the document schema. `run` materializes each stage's output as Parquet
in the shared scratch directory, so losing an executor only reruns work from the current stage.

No stage truncates its input texts, and empty input produces empty output. Extra columns, regardless
of name, pass through unchanged until the packing stage drops them.
"""

from pyspark.sql import DataFrame, SparkSession

from tallylog.llm import dataset, language, mixing, plans, simhash, toxicity
from tallylog.scratch import materialize, release, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the dataset's labels.

    Null and empty texts are kept. Only the text is scored, so duplicates get the same prediction.
    """
    return toxicity.filter_non_toxic(
        docs, plans.train_toxicity_network(docs, dataset.read_labels(spark, sf_dir))
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no majority language known to the model.

    Null and empty texts are dropped. A null ``lang`` or id only excludes a row from training.
    Duplicate rows get the same prediction.
    """
    return language.filter_by_language(docs, plans.train_language_network(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Identical rows collapse to one. Null and empty texts count as duplicates of each other, and a
    null id is kept only if its group has no non-null id.
    """
    return simhash.drop_near_duplicates(
        docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count.

    Upsampled documents are repeated with their original id, and one document per source may be
    truncated. Texts without words are dropped. A null source is treated as its own source, and
    duplicate rows as separate documents.
    """
    return mixing.mix(docs, plans.MIX_RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed corpus and assign each chunk a position in a training sequence.

    Duplicate rows are packed separately, a null text becomes one EOS token, and null ids stay null.
    """
    return plans.sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the dataset's documents and return the final stage's output."""
    docs = dataset.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as scratch_dfs:
            result = materialize(stage(spark, docs, sf_dir))
            scratch_dfs.remove(result)
        release(docs)
        docs = result
    return docs
