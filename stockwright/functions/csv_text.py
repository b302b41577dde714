"""Parse records and fields from whole CSV files stored in a string column.

``from_csv`` parses a single record with a fixed column order. These files contain multiple
records, have line breaks inside quoted fields, and vary in column order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.columns import ColumnOrName, as_column

_QUOTED = r'"((?:[^"]++|"")*+)"?+'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def records(file_text: ColumnOrName) -> Column:
    """Split a file into raw records, including the header and skipping blank lines and any BOM."""
    return F.regexp_extract_all(
        F.regexp_replace(file_text, "\\A\ufeff", ""), F.lit(_RECORD), 0
    )


def header(file_text: ColumnOrName) -> Column:
    """Return the unquoted values of the file's first record."""
    first_record = F.regexp_extract(file_text, f"\\A\ufeff?+[\\r\\n]*+({_RECORD})", 1)
    return F.transform(fields(first_record), value)


def ends_inside_quotes(line: ColumnOrName) -> Column:
    """Check whether the first line of a record ends in an unterminated quoted field."""
    return as_column(line).rlike(f'\\A(?:{_FIELD}[,\\r])*+"(?:[^"]++|"")*+\\z')


def is_single_record(text: Column) -> Column:
    """Check whether the text is a single record, with no line breaks outside quotes."""
    return text.rlike(rf"\A{_RECORD}\z")


def fields(record: Column) -> Column:
    """Split a record into raw fields. Most have no quotes and take a much cheaper plain split."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def value(field: Column) -> Column:
    """Unquote a raw field, returning null if it is empty. Whitespace is not trimmed."""
    unescaped = F.regexp_replace(F.regexp_extract(field, _QUOTED, 1), '""', '"')
    unquoted = F.concat(unescaped, F.regexp_replace(field, rf"\A{_QUOTED}", ""))
    is_empty = field.isin("", '"', '""')
    return F.when(~is_empty, F.when(field.startswith('"'), unquoted).otherwise(field))
