"""Parse and format CSV text stored in a string column.

Spark's CSV reader pads short rows and converts empty fields to null. Lap files need to distinguish
missing fields from empty ones, so their lines are split with column expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next field. In a quoted field, commas are literal until the closing quote or end of line.
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
# Strips the enclosing quotes from a quoted field and unescapes doubled quotes.
_UNQUOTE_PATTERN = r'(?:\A"|\G(?<=""))([^"]*+)(?:"(")|"?([\s\S]*))'


def csv_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF. A trailing newline does not add an empty line."""
    body = F.regexp_replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), r"\n\z", "")
    return F.when(text != "", F.split(body, "\n")).otherwise(
        F.array().cast("array<string>")
    )


def split_csv_line(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Use :func:`get_csv_field` to extract the values."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def get_csv_field(fields: Column | str, index: int) -> Column:
    """Return the unquoted field at a zero-based index, or null if the index is out of range."""
    field = F.get(fields, index)
    return F.when(
        field.startswith('"'), F.regexp_replace(field, _UNQUOTE_PATTERN, "$1$2$3")
    ).otherwise(field)


def quote_csv_field(text: Column) -> Column:
    """Quote and escape a field only if it contains a comma, a quote or a line break."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def to_csv_line(*fields: Column) -> Column:
    """Join fields with commas, writing nulls as empty fields."""
    return F.concat_ws(
        ",", *[F.coalesce(field.cast("string"), F.lit("")) for field in fields]
    )
