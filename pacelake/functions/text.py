"""Unicode-aware text trimming, cleaning and tokenisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_SPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
_WORD_CHARS = r"\p{L}\p{N}_"

# Patterns stripped from posts, in order: URLs, mentions, then keycap emoji and all other symbols.
_NOISE_PATTERNS = (
    rf"(?:http|www)[^{_SPACE_CHARS}]+",
    rf"@[{_WORD_CHARS}]+",
    rf"[0-9#*]\uFE0F?\u20E3|[^{_WORD_CHARS}{_SPACE_CHARS}.!?,]",
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: Column | str) -> Column:
    """Normalise a name or tag for matching by trimming and lowercasing it."""
    return F.lower(trimmed(text))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def fill_unknown(text: Column | str) -> Column:
    """Replace null or empty strings with ``UNKNOWN``."""
    return F.coalesce(empty_to_null(text), F.lit("UNKNOWN"))


def flag_or_null(text: Column) -> Column:
    """Parse exactly ``true`` or ``false`` (case-insensitive, no padding) as a boolean. Return null otherwise."""
    return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def clean_text(text: Column | str) -> Column:
    """Remove URLs, mentions, emoji and symbols from a post, and collapse whitespace. Null becomes an empty string."""
    cleaned = F.coalesce(text, F.lit(""))
    for pattern in _NOISE_PATTERNS:
        cleaned = F.regexp_replace(cleaned, pattern, "")
    return F.trim(F.regexp_replace(cleaned, f"[{_SPACE_CHARS}]+", " "))


def word_tokens(cleaned: Column | str) -> Column:
    """Split text into lowercase, letter-only tokens, preserving order."""
    return F.regexp_extract_all(F.lower(cleaned), F.lit(r"\p{L}+"), 0)


def comma_list(text: Column) -> Column:
    """Split on commas and trim each item, keeping empty items. Null or empty input yields an empty array."""
    items = F.transform(F.split(text, ","), trimmed)
    return F.when(text != "", items).otherwise(F.array().cast("array<string>"))


def drop_null_elements(array_col: Column | str) -> Column:
    """Remove nulls from a string array. A null array becomes an empty array."""
    return F.coalesce(F.array_compact(array_col), F.array().cast("array<string>"))


def distinct_tags(tags: Column | str) -> Column:
    """Normalise and deduplicate an array of tags, dropping null and empty values."""
    return F.array_except(F.transform(tags, folded), F.array(F.lit(""), F.lit(None)))
