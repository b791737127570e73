"""Serialization and parsing for the wire format: one flat UTF-8 JSON object per message."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylog.functions.times import format_time

# JSON keys ingested as strings. Producers use both the "referer" and "referrer" spellings.
TEXT_KEYS = [
    "host",
    "time",
    "method",
    "url",
    "response",
    "bytes",
    "referer",
    "referrer",
    "useragent",
]

# String fields accept any JSON value, so one type mismatch can't invalidate the record. The variant
# preserves whether latency was quoted, and accepts anything but an object with duplicate keys.
_TEXT_FIELDS = ", ".join(f"{key}: string" for key in TEXT_KEYS)
RECORD_SCHEMA = f"struct<{_TEXT_FIELDS}, latency: variant>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_STRING_CAPTURE_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

# The JSON reader reformats decimals and exponents and rejects very long numbers. Quoting these
# values before parsing preserves their text and stops them being read as integers. The regex
# resumes from its previous match, skipping strings, short integers and flat arrays and objects.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_CONTAINER_PATTERN = rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}])*+[\]}}]'
_SKIPPED_TOKENS_PATTERN = rf'(?:\A\s*+\{{|{_STRING_PATTERN}|-?\d{{1,18}}+(?![\d.eE])|{_FLAT_CONTAINER_PATTERN}|[^"\d\-\[{{])*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_NEXT_INEXACT_NUMBER_PATTERN = (
    rf"(?s)\G({_SKIPPED_TOKENS_PATTERN})({_NUMBER_PATTERN})(?=\s*+[,}}])"
)
_MAYBE_INEXACT_PATTERN = r'"\s*+:\s*+-?(?:\d{19}|\d++[.eE])'

# Random and unknown to producers, so a payload can't spoof the envelope it is parsed in.
_SENTINEL = secrets.token_hex(8)


def decode_payload(value: Column) -> Column:
    """Decode payload bytes as UTF-8; null if invalid."""
    return F.try_validate_utf8(value.cast("string"))


def parse_record(text: Column) -> Column:
    """Parse text into a `RECORD_SCHEMA` struct; null unless it is exactly one JSON object."""

    def parse(json_text: Column) -> Column:
        return F.coalesce(
            _parse_object(json_text, RECORD_SCHEMA),
            _parse_with_latency_fallback(json_text),
        )

    quoted = F.regexp_replace(text, _NEXT_INEXACT_NUMBER_PATTERN, '$1"$2"')
    preprocessed = F.when(text.rlike(_MAYBE_INEXACT_PATTERN), quoted).otherwise(text)
    return F.transform(F.array(preprocessed), parse)[0]


def unquoted_int(value: Column) -> Column:
    """Cast a variant to a 32-bit integer; null unless it is an unquoted JSON integer."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def encode_record(request: Column) -> Column:
    """Serialize a request struct as a JSON message in the format producers send."""
    message = F.struct(
        request["host"].alias("host"),
        format_time(request["time"]).alias("time"),
        request["method"].alias("method"),
        request["url"].alias("url"),
        request["response"].alias("response"),
        request["bytes"].cast("string").alias("bytes"),
        request["referer"].alias("referrer"),
        request["useragent"].alias("useragent"),
        request["latency"].alias("latency"),
    )
    return F.to_json(message, {"ignoreNullFields": "false"})


def parse_members(text: Column) -> Column:
    """Parse all JSON object members, known or not, for `member_types`; null if not an object."""
    # The number 7 and the string "7" are indistinguishable once read as strings, so prefix every
    # key and string value with "s", which no other JSON value starts with.
    return _parse_object(
        F.regexp_replace(text, _STRING_CAPTURE_PATTERN, '"s$1'), "map<string, string>"
    )


def member_types(members: Column) -> Column:
    """Return ``(field, json_type)`` pairs from `parse_members`, keeping order and duplicate keys."""
    return F.transform(
        F.map_entries(members),
        lambda member: F.struct(
            F.substr(member["key"], F.lit(2)).alias("field"),
            _json_type(F.left(member["value"], F.lit(1))).alias("json_type"),
        ),
    )


def _json_type(first_character: Column) -> Column:
    return (
        F.when(first_character.isNull(), "null")
        .when(first_character == "s", "string")
        .when(first_character == "{", "object")
        .when(first_character == "[", "array")
        .when(first_character.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _parse_with_latency_fallback(text: Column) -> Column:
    """Reparse a rejected record in case it only failed because latency was not a valid variant."""
    record = _parse_object(text, f"struct<{_TEXT_FIELDS}, latency: string>")
    prefixed_record = F.from_json(
        F.regexp_replace(text, _STRING_CAPTURE_PATTERN, '"s$1'), "slatency string"
    )
    latency = F.try_parse_json(prefixed_record["slatency"])
    return F.transform(
        F.array(record), lambda parsed: parsed.withField("latency", latency)
    )[0]


def _parse_object(text: Column, schema: str) -> Column:
    # from_json ignores anything after the first value, so wrap the text in an array between two
    # sentinels. Anything but a single object then fails to parse, adds an element or displaces a
    # sentinel.
    sentinel_json = f'{{"host":"{_SENTINEL}"}}'
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"items":[{sentinel_json},'), text, F.lit(f",{sentinel_json}]}}")
        ),
        f"items array<{schema}>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid_envelope(parsed: Column) -> Column:
        first_is_sentinel, last_is_sentinel = (
            F.get(parsed["items"], i)["host"] == _SENTINEL for i in (0, 2)
        )
        return (
            parsed.broken.isNull()
            & (F.size(parsed["items"]) == 3)
            & first_is_sentinel
            & last_is_sentinel
        )

    # Filter a single-element array so the envelope is parsed once despite multiple references.
    return F.get(F.get(F.filter(F.array(envelope), is_valid_envelope), 0)["items"], 1)
