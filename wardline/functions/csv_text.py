"""Parse CSV text stored in a string column.

Spark's CSV source applies one header to all files and cannot reject an entire file. Each upload has its
own header, so uploads are parsed with regular expressions instead. All quantifiers are possessive, which keeps
matching time linear and stack depth constant on text of any length.

Records end at LF or CRLF and fields at commas, both outside quotes. A quote opens only at the start of a field
and is escaped by doubling; text after the closing quote is appended to the field. Empty lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_RECORD_END = r"(?:\r?\n|\z)"
_NEXT_RECORD = rf"\G({_FIELD}(?:,{_FIELD})*+){_RECORD_END}"
# Group 1 is the quoted part of a field, group 2 the rest.
_COMMA_AND_FIELD = rf',(?:"({_INSIDE_QUOTES})")?+([^,]*+)'

_BYTE_ORDER_MARK = "\ufeff"


def strip_bom(text: Column) -> Column:
    """Remove one leading byte order mark, if present."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def records(text: Column) -> Column:
    """Split CSV text into records, preserving quotes and stopping at the first unclosed quote."""
    matches = F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1)
    return F.array_remove(
        F.when(text.contains('"'), matches).otherwise(F.split(text, r"\r?\n")), ""
    )


def cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    quoted_parts, unquoted_parts = (
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(_COMMA_AND_FIELD), group
        )
        for group in (1, 2)
    )
    values = F.zip_with(
        quoted_parts,
        unquoted_parts,
        lambda head, tail: F.concat(F.replace(head, F.lit('""'), F.lit('"')), tail),
    )
    return F.when(record.contains('"'), values).otherwise(F.split(record, ","))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside quotes, meaning the record continues on the next line."""
    return line.contains('"') & line.rlike(rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z')


def is_well_formed(text: Column, max_fields: Column) -> Column:
    """Check that every quote is closed and no record has more than ``max_fields`` fields."""
    max_commas = F.greatest(max_fields - 1, F.lit(0)).cast("string")
    pattern = F.concat(
        F.lit(rf"\A(?:{_FIELD}(?:,{_FIELD}){{0,"),
        max_commas,
        F.lit(rf"}}+{_RECORD_END})*+\z"),
    )
    return F.regexp_like(text, pattern)
