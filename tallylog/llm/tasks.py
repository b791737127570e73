"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited chunks of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallylog.files import Files
from tallylog.llm.arrays import byte_lengths, chunk_slices
from tallylog.scratch import scratch_path

# A task's working memory is a multiple of the amount of text it processes at once. A single text
# larger than this limit gets its own chunk.
CHUNK_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def annotate(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to arrays of `sanitized_text`.

    Replaces columns with the same name. Only the text is sent to Python, and nothing is shuffled.
    """
    output_schema = StructType.fromDDL(schema)
    # The generator blocks predicate pushdown, so later filters can't make Spark run the UDF twice.
    columns = F.inline(F.array(_apply_text_udf(docs.sparkSession, func, output_schema)))
    return docs.drop(*output_schema.names).select("*", columns)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], Sequence[bool]]
) -> DataFrame:
    """Return the unmodified rows whose `sanitized_text` satisfies ``predicate``."""
    schema = StructType.fromDDL("passes boolean")
    return docs.where(
        _apply_text_udf(
            docs.sparkSession, lambda texts: [predicate(texts)], schema
        ).passes
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches so each has at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch["text"]), max_bytes):
            yield batch[chunk]
    release_unused_memory()


def release_unused_memory() -> None:
    """Release unused Arrow pool memory, which would otherwise keep counting against the worker."""
    pa.default_memory_pool().release_unused()


def ship_package(spark: SparkSession) -> None:
    """Make tallylog importable in tasks without installing it on the executors."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("tallylog"), "tallylog"):
            archive.writestr(name, source)
    path = scratch_path(spark, "tallylog") + ".zip"
    Files(spark, path).publish_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], schema: StructType
) -> Column:
    ship_package(spark)
    struct_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def text_udf(texts: pa.Array) -> pa.Array:
        results = [pa.array([], struct_type)]
        for chunk in chunk_slices(byte_lengths(texts), CHUNK_BYTES):
            columns = zip(func(texts[chunk]), struct_type, strict=True)
            typed_columns = [pa.array(values, field.type) for values, field in columns]
            results.append(
                pa.StructArray.from_arrays(typed_columns, fields=list(struct_type))
            )
        release_unused_memory()
        return pa.concat_arrays(results)

    return text_udf(sanitized_text())


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
