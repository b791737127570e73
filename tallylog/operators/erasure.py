"""Delete client data from the log table and raw archive in response to erasure requests."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.operators.filters import filter_not_null
from tallylog.operators.joins import materialize_lookup, join_lookup
from tallylog.operators.parsing import parse_messages
from tallylog.scratch import scratch_scope
from tallylog.sources.tables import FileTable

# A row's physical position: its file, the block of rows in that file, and its offset in the block.
_BLOCK_KEYS = ["_file", "_block"]
_ROW_POSITION_KEYS = [*_BLOCK_KEYS, "_bit"]
_BLOCK_BITS = 12


def erase_clients(table: FileTable, archive: FileTable, hosts: DataFrame) -> None:
    """Delete the requests and raw messages of every ``host`` in ``hosts``, using exact matching.

    A message is deleted if its request has a listed host, or if a listed host appears between two
    consecutive double quotes anywhere in its payload, which also covers malformed messages. Only
    affected partitions are rewritten, and each table is updated atomically, so an interrupted run
    is safe to retry. Erasure is complete once the `unused_folders` of both tables are deleted.
    """
    with scratch_scope():
        target_hosts = materialize_lookup(
            filter_not_null(hosts, "host").select("host").distinct()
        )
        _delete_rows(
            table, lambda df: join_lookup(df, target_hosts, ["host"], "left_semi")
        )
        _delete_rows(
            archive, lambda messages: _find_messages_with_hosts(messages, target_hosts)
        )
    table.delete_replaced()
    archive.delete_replaced()


def _delete_rows(
    table: FileTable, find_matches: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite a table without the rows whose `_ROW_POSITION_KEYS` are returned by ``find_matches``.

    Matching reads only a few columns. The result is stored as deletion vectors, one bit per row,
    which remain broadcastable at a much larger scale than a key list and avoid shuffling full rows.
    """
    if not table.folders():
        return
    existing = table.read()
    file_path = F.col("_metadata.file_path").alias("_path")
    row_index = F.col("_metadata.row_index")
    block_id = F.shiftright(row_index, _BLOCK_BITS).alias("_block")
    bit_offset = (row_index % 2**_BLOCK_BITS).alias("_bit")
    paths = existing.select(file_path).distinct()
    file_ids = F.broadcast(
        materialize_lookup(paths.withColumn("_file", F.monotonically_increasing_id()))
    )

    def with_row_position(df: DataFrame) -> DataFrame:
        return df.select("*", file_path, block_id, bit_offset).join(
            file_ids, "_path", "left"
        )

    matches = (
        find_matches(with_row_position(existing))
        .select(*_ROW_POSITION_KEYS)
        .repartition(*_BLOCK_KEYS)
    )
    bitmap = F.substring(F.bitmap_construct_agg("_bit"), 1, 2**_BLOCK_BITS // 8)
    deletion_vectors = materialize_lookup(
        matches.groupBy(*_BLOCK_KEYS).agg(bitmap.alias("_marks"))
    )

    def apply_deletion_vectors(df: DataFrame) -> DataFrame:
        byte = F.substr("_marks", F.shiftright("_bit", 3).cast("int") + 1, F.lit(1))
        delete_bit = F.getbit(
            F.ascii(_decode_bytewise(byte)), (F.col("_bit") % 8).cast("int")
        )
        return join_lookup(
            with_row_position(df), deletion_vectors, _BLOCK_KEYS, "left"
        ).filter(F.zeroifnull(delete_bit) == 0)

    affected_files = F.broadcast(deletion_vectors.select("_file").distinct())
    affected_partitions = table.partitions_of(
        with_row_position(existing).join(affected_files, "_file", "left_semi")
    )
    table.rewrite(affected_partitions, apply_deletion_vectors, balance=False)


def _find_messages_with_hosts(messages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return the `_ROW_POSITION_KEYS` of messages containing any of the hosts, once per match."""
    host_names = materialize_lookup(
        hosts.select(_decode_bytewise(F.col("host")).alias("name"))
    )
    min_length, max_length = host_names.agg(
        F.min(F.length("name")), F.max(F.length("name"))
    ).first()
    quoted_strings = F.regexp_extract_all(
        _decode_bytewise(F.col("value")), F.lit(_quoted_pattern(host_names))
    )
    parsed_host = F.when(F.col("reason").isNull(), _decode_bytewise(F.col("host")))
    candidates = F.filter(
        F.array_union(quoted_strings, F.array(parsed_host)),
        lambda name: F.length(name).between(min_length, max_length),
    )
    candidate_rows = parse_messages(messages).select(
        *_ROW_POSITION_KEYS, F.explode(candidates).alias("name")
    )
    return join_lookup(candidate_rows, host_names, ["name"], "left_semi")


def _quoted_pattern(host_names: DataFrame) -> str:
    """Build a regex for text between consecutive quotes, limited to bytes found in any ``name``."""
    char_rows = (
        host_names.select(F.explode(F.split("name", "")).alias("letter"))
        .distinct()
        .collect()
    )
    allowed = {row.letter for row in char_rows} - {'"'}
    excluded = "".join(
        rf"\x{byte:02x}" for byte in range(256) if chr(byte) not in allowed
    )
    return f'"([^{excluded}]*+)(?=")'


def _decode_bytewise(value: Column) -> Column:
    """Decode each byte as one character, so that non-UTF-8 payloads can also be searched."""
    return F.decode(value.cast("binary"), "ISO-8859-1")
