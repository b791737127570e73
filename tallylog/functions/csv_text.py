"""Column expressions for parsing individual CSV lines.

Fields are comma-delimited and may be double-quoted. Quotes are escaped by doubling them, and
backslashes are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark CSV reader and writer options. Without charToEscapeQuoteEscaping, NUL is treated as an
# escape character and dropped.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_LONG_LINE_THRESHOLD = 2048


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line has an unterminated quoted field, which Spark silently accepts."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def parse_header(header: Column) -> Column:
    """Extract all column names from a header line, stripping enclosing quotes."""
    fields = F.regexp_extract_all(
        F.concat(header, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.transform(
        fields, lambda field: F.regexp_replace(field, r'\A"(.*)"\z', "$1")
    )


def split_fields(line: Column, num_fields: int) -> Column:
    """Return the first ``num_fields`` fields as an array, with null for empty or missing fields."""
    field_names = [f"field_{i}" for i in range(num_fields)]
    # The parser fails the job on too many fields, so drop extra fields from long lines first.
    leading_fields = F.regexp_extract(
        line, rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{num_fields - 1}}}+", 0
    )
    truncated_line = F.when(
        F.octet_length(line) < _LONG_LINE_THRESHOLD, line
    ).otherwise(leading_fields)
    # from_csv treats U+FFFF as a line separator and leaks the remainder into the next row. Replace
    # it during parsing with a line feed, which from_csv reads literally and no input line contains.
    line_separator = F.lit("\uffff")
    placeholder = F.lit("\n")
    fields = F.from_csv(
        F.replace(truncated_line, line_separator, placeholder),
        ", ".join(f"{name} string" for name in field_names),
        {**QUOTE_OPTIONS, "maxColumns": str(max(num_fields, _LONG_LINE_THRESHOLD) + 1)},
    )
    original_char = F.when(line.contains(line_separator), line_separator).otherwise(
        placeholder
    )
    return F.array(
        *[F.replace(fields[name], placeholder, original_char) for name in field_names]
    )
