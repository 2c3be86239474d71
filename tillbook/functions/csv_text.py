"""Strict parsing of CSV text stored in a string column.

Spark's CSV reader repairs malformed quoting and rounds numbers that don't fit. Uploads must be
validated exactly as received, so these expressions return null for any malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LINE_END = r"\r?\n"

# One RFC 4180 field. The quantifiers are possessive so that a long field cannot overflow the regex engine's stack.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_byte_order_mark(body: Column) -> Column:
    """Remove the leading byte-order mark (BOM) that some editors add."""
    return when(body.startswith(BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)


def split_lines(text: Column) -> Column:
    """Split text on CRLF or LF, keeping empty lines."""
    return split(text, LINE_END)


def first_line(text: Column) -> Column:
    """Return the first line without splitting the rest of the text."""
    return split(text, LINE_END, 2)[0]


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        matches_fully(line, f"{FIELD}(?:,{FIELD})*+"), fields
    )


def split_leading_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping before the first field with malformed quoting."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({FIELD}),"))
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def quote_if_needed(text: Column) -> Column:
    """Format text as an RFC 4180 field, quoting and escaping it if needed."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def parse_id(text: Column) -> Column:
    """Parse ASCII digits as a 64-bit ID."""
    return when(matches_fully(text, "[0-9]+"), text.try_cast("bigint"))


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a signed number, returning null unless it fits the integer or decimal type without rounding."""
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    fraction_pattern = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
    return when(
        matches_fully(text, f"-?[0-9]+{fraction_pattern}"), text.try_cast(data_type)
    )


def parse_date(text: Column, allow_time: bool = False) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. With ``allow_time``, anything after a space or ``T`` is ignored."""
    time_pattern = "(?s:[ T].*)?" if allow_time else ""
    is_well_formed = matches_fully(
        text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}" + time_pattern
    )
    return when(is_well_formed, substring(text, 1, 10).try_cast("date"))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as a feed column's type. ``LongType`` columns are IDs, and dates may have a time suffix."""
    if data_type == StringType():
        return text
    if data_type == DateType():
        return parse_date(text, allow_time=True)
    return parse_id(text) if data_type == LongType() else parse_number(text, data_type)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Unquote, trim and parse a field. An empty string becomes null unless it was quoted."""
    value = parse_value(trim(unquoted(field)), data_type)
    return when(trim(field) != "", value) if data_type == StringType() else value
