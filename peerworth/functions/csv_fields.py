"""Strict parsing of CSV lines and fields.

Spark's built-in CSV reader silently repairs malformed quoting and parses '12.5d' as a number. Use
these stricter expressions for loads that must reject such lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from peerworth.functions.numeric import finite_or_null

# Strings treated as null in numeric fields.
NULL_VALUES = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_COMPLETE_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"[^"]*+(?:""[^"]*+)*+\z'
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_YEAR_PATTERN = r"\A[0-9]{1,9}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_bom(line: Column) -> Column:
    """Remove the leading byte order mark (BOM), if any, from a file's first line."""
    return regexp_replace(line, r"\A\x{FEFF}", "")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_COMPLETE_LINE_PATTERN), quoted_fields
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_missing(text: Column) -> Column:
    """Return whether a trimmed numeric field is null or one of ``NULL_VALUES``."""
    return text.isNull() | text.rlike(rf"\A(?:{'|'.join(NULL_VALUES)})\z")


def parse_amount(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent. Return null if invalid."""
    return finite_or_null(when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))


def parse_written_amount(text: Column) -> Column:
    """Parse an amount, also accepting the 'Infinity' and '-Infinity' literals that Spark writes."""
    return coalesce(
        parse_amount(text),
        when(text.isin("Infinity", "-Infinity"), text.try_cast("double")),
    )


def parse_year(text: Column) -> Column:
    """Parse one to nine digits as an integer. Return null if invalid."""
    return when(text.rlike(_YEAR_PATTERN), text.try_cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a calendar date in yyyy-MM-dd format. Return null if invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
