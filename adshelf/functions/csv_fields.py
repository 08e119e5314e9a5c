"""Strict parsing and validation of individual CSV lines.

Spark's CSV reader tolerates malformed quotes and parses dates leniently. Validation must detect both, so the format is
defined with regular expressions: a field either has no double quotes, or is fully quoted with inner quotes doubled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and non-recursive, regardless of line length.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
LINE_PATTERN = rf"\A(?>{FIELD_PATTERN})(?:,(?>{FIELD_PATTERN}))*+\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(LINE_PATTERN), quoted_fields
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones. Return null for an empty field, quoted or not."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Return null for other formats and invalid calendar dates."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
