"""Strict parsing and serialisation of JSON objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "pacelake_sealed"
# Matches a quote followed by optional whitespace and an opening brace, literal or JSON-escaped.
# Such a quote can only occur inside a string or at its start.
_OBJECT_LIKE_STRING_PATTERN = (
    r'"(?=(?: |\\[tnr]|\\u00(?:20|0[9aAdD]))*+(?:\{|\\u007[bB]))'
)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a string containing exactly one JSON object into a struct. Return null for any other input.

    Missing fields and fields with a type mismatch become null without affecting the other fields.

    ``from_json`` alone returns a struct of nulls for malformed input and ignores anything after the
    first value. To validate in a single pass, the input is wrapped in an array and followed by a sentinel,
    which only parses as the second element if the input is complete and has no trailing content.
    The sentinel contains a hash of the input, so the input cannot spoof it.
    """
    text_hash = F.xxhash64(text)
    envelope = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        text_hash.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        envelope,
        f"array<struct<{schema}, {_SENTINEL_FIELD}: bigint>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_object(items: Column) -> Column:
        return F.when(
            F.get(items, 1)[_SENTINEL_FIELD] == text_hash,
            F.get(items, 0).dropFields(_SENTINEL_FIELD),
        )

    return F.get(F.transform(F.array(parsed), extract_valid_object), 0)


def has_object_like_strings(text: Column) -> Column:
    """Check whether JSON text may contain a string that starts like an object.

    When parsed as a string type, such a value is indistinguishable from a real object.
    """
    return text.rlike(_OBJECT_LIKE_STRING_PATTERN)


def escape_object_like_strings(text: Column) -> Column:
    """Prefix the content of object-like JSON strings with an underscore."""
    return F.regexp_replace(text, _OBJECT_LIKE_STRING_PATTERN, '"_')


def to_json_with_nulls(struct_col: Column) -> Column:
    """Serialise a struct to JSON, including its null fields."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def upsert_json_fields(text: Column, **fields: Column) -> Column:
    """Add fields to a JSON object string, replacing existing fields with the same name."""
    existing_fields = F.from_json(text, "map<string, variant>")
    filtered_json = F.to_json(
        F.map_filter(existing_fields, lambda name, _: ~name.isin(*fields))
    )
    base_json = F.when(
        text.rlike('"(?:' + "|".join(fields) + ')"'), F.coalesce(filtered_json, text)
    ).otherwise(text)
    updates_json = to_json_with_nulls(
        F.struct(*[value.alias(name) for name, value in fields.items()])
    )
    merged_json = F.concat(
        F.regexp_replace(base_json, r"\}\s*\z", ","), F.substr(updates_json, F.lit(2))
    )
    return F.when(base_json.rlike(r"\A\s*\{\s*\}"), updates_json).otherwise(merged_json)
