"""Expressions that split CSV text into records and fields.

Spark's CSV reader applies one header to a whole directory and does not expose a record's field count.
Incoming files each have their own header, and records with extra fields must be quarantined, so they
are parsed with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.cells import BYTE_ORDER_MARK

_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?!")'
_RECORD = rf"{_LINE_WITHOUT_QUOTES}|(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE = (
    rf'^(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z'
)


def split_records(content: Column) -> Column:
    """Split file content into records, dropping the byte-order mark and empty lines but keeping quoted newlines."""
    text = F.coalesce(
        F.when(content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))),
        content,
        F.lit(""),
    )
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a record's first line ends inside a quoted field. Quotes open only at the start of a field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
