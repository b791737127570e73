"""Readers for a dataset's corpus tables, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylog.files import Files

# Spark cannot split a Parquet row group, and one of this size takes a minute on a single core.
_ROW_GROUP_BYTES = 64 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``(doc_id, text, lang, source, n_chars)``.

    A small single-file table is repartitioned across all cores. Other tables keep their input
    partitioning.
    """
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    if len(docs.inputFiles()) != 1 or Files(spark, path).size(path) > _ROW_GROUP_BYTES:
        return docs
    repartitioned = docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return repartitioned.sortWithinPartitions("doc_id")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``(doc_id, quality, toxic)`` for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``(vec_id, embedding)``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``(page_id, url, html)``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Flag documents held out from training: the id's CRC-32 modulo ``folds`` equals ``fold``.

    A null id is never held out.
    """
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")
