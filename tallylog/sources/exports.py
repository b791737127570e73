"""Write CSV exports and read CSV files, including external ones with differing headers."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylog.files import Files
from tallylog.functions.csv_text import QUOTE_OPTIONS
from tallylog.operators.csv_lines import (
    split_headers_and_bodies,
    parse_fields,
    extract_fields,
)
from tallylog.operators.joins import join_lookup
from tallylog.operators.parsing import filter_accepted, filter_rejected
from tallylog.operators.reports import Report, history_report
from tallylog.schema import LOG_COLUMNS, LOG_SCHEMA, column_names
from tallylog.sources.tables import Batch, FileTable, Table

# Use standard quoting and no whitespace trimming so that any text round-trips unchanged.
_CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "multiLine": "true",
    # Multiline CSV files aren't splittable, so cap their size.
    "maxRecordsPerFile": "500000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'",
}

# Matches the names of files written by `export_csv`.
_EXPORT_FILE_PATTERN = re.compile(r"export-[0-9a-f]{32}-\d+\.csv")

_MAX_OPEN_FILES = 32


def export_csv(logs: DataFrame, folder: str, schema: str = LOG_SCHEMA) -> None:
    """Write requests with a non-null time to ``folder`` as UTF-8 CSV files, each with a header.

    Files are staged until all are complete, then replace the previous export, which is moved to
    ``_replaced/`` under names that CSV readers ignore. Other files in ``folder`` are untouched.
    """
    fs = Files(logs.sparkSession, folder)
    export_name = f"export-{uuid4().hex}"
    staging_dir = f"{folder}/_{export_name}"
    export_df = logs.filter(F.col("time").isNotNull()).select(*column_names(schema))
    export_df.write.options(**_CSV_OPTIONS).csv(staging_dir)
    for old_file in filter(_EXPORT_FILE_PATTERN.fullmatch, fs.names(folder)):
        fs.move(f"{folder}/{old_file}", f"{folder}/_replaced/{old_file}.old")
    for index, part_file in enumerate(fs.names(staging_dir)):
        fs.move(f"{staging_dir}/{part_file}", f"{folder}/{export_name}-{index:05d}.csv")
    fs.remove(staging_dir)


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read requests from all CSV files in ``folder``, resolving each file's columns by header name.

    External files are parsed line by line so that an unclosed quote can't corrupt later lines.
    Files written by `export_csv` are known to be well-formed and may contain multiline fields.
    """
    paths = [unquote(path) for path in _read_lines(spark, folder).inputFiles()]
    export_paths = {
        path
        for path in paths
        if _EXPORT_FILE_PATTERN.fullmatch(path.rpartition("/")[2])
    }
    export_df = spark.read.options(**_CSV_OPTIONS).csv(sorted(export_paths), LOG_SCHEMA)
    if len(export_paths) == len(paths):
        return export_df
    fields = read_csv_fields(
        spark, sorted(set(paths) - export_paths) if export_paths else folder
    )
    external_df = filter_accepted(parse_fields(fields)).select(*LOG_COLUMNS)
    return external_df.unionByName(export_df) if export_paths else external_df


def history_of_exports(
    spark: SparkSession, folder: str, since: datetime | None = None
) -> Report:
    """Build the history dashboard's panels from a directory of CSV files."""
    return history_report(read_csv(spark, folder), since)


def line_quarantine_table(spark: SparkSession, path: str) -> FileTable:
    """Return the table of rejected `read_csv_fields` lines, with raw text and rejection reason."""
    return FileTable(spark, path, "file string, line string, reason string")


def import_lines(
    fields: DataFrame, table: Table, quarantine: Table, import_name: str | None = None
) -> None:
    """Parse CSV fields, appending valid rows to ``table`` and rejected ones to ``quarantine``.

    ``fields`` comes from `read_csv_fields` or `extract_export_fields`. Passing ``import_name``
    makes the import idempotent.
    """
    batch = Batch(f"import {import_name}", 0) if import_name else None
    parsed = parse_fields(fields)
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    parsed = parsed.withColumn("line", rejected_line).persist()
    try:
        quarantine.append(filter_rejected(parsed), batch)
        table.append(filter_accepted(parsed), batch)
    finally:
        parsed.unpersist()


def read_csv_fields(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Apply `extract_fields` to a directory or list of CSV files, dropping header rows.

    Each row includes its source ``file``. Only the first line of each file is fetched up front;
    large files are then read in parallel splits.
    """
    lines = _read_lines(spark, folder)
    headers = _read_headers(lines).withColumn("header_line", F.col("header"))
    fields = extract_fields(lines, headers, ["file"])
    # Keep a header that has no time column, so it is quarantined with the lines it invalidates.
    is_header = F.col("has_time_column") & F.col("line").eqNullSafe(
        F.col("header_line")
    )
    return fields.filter(~is_header).drop("header_line")


def unpack_exports(export_lines: DataFrame, folder: str) -> None:
    """Write a table of export lines back out as CSV files in a new directory.

    Each task writes its own partition of an export with a copy of the header, so a large export
    isn't bottlenecked on a single task. Exports without a header are skipped.
    """
    headers, lines = split_headers_and_bodies(export_lines)
    body = join_lookup(
        lines.withColumn("share", F.spark_partition_id()), headers, ["export_id"]
    )
    row_num = F.row_number().over(
        Window.partitionBy("export_id", "share").orderBy("line_no")
    )
    text = F.when(row_num == 1, F.concat_ws("\r\n", "header", "line")).otherwise(
        F.col("line")
    )
    sorted_df = body.withColumn("text", text).sortWithinPartitions(
        "export_id", "share", "line_no"
    )
    writer = sorted_df.select("export_id", "share", "text").write.partitionBy(
        "export_id", "share"
    )
    writer.text(folder, lineSep="\r\n")


def _read_lines(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    line = F.col("value")
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        _normalize_uri(F.col("_metadata.file_path")).alias("file"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )


def _read_headers(lines: DataFrame) -> DataFrame:
    """Read ``(file, header)`` rows on the driver, since a Spark scan can't stop after one line."""
    spark = lines.sparkSession
    uris = lines.inputFiles()
    paths = [unquote(uri) for uri in uris]
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        first_lines = (
            pool.map(Files(spark, paths[0]).first_line, paths) if paths else []
        )
    headers = [
        line.decode("utf-8-sig", "replace").removesuffix("\r") for line in first_lines
    ]
    table = pa.table(
        {"file": pa.array(uris, pa.string()), "header": pa.array(headers, pa.string())}
    )
    return spark.createDataFrame(table).withColumn(
        "file", _normalize_uri(F.col("file"))
    )


def _normalize_uri(uri: Column) -> Column:
    return F.replace(uri, F.lit(":///"), F.lit(":/"))
