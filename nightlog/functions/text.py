"""Tokens, word normalization and field selection for line-oriented text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace tokens: runs of characters other than space, tab, line feed,
# carriage return and form feed (vertical tab and no-break space belong to tokens).
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# The part of a lower-cased token from its first to its last letter (L) or
# decimal digit (Nd); inner characters are kept.
WORD_CORE_PATTERN = r"(?s)[\p{L}\p{Nd}](?:.*[\p{L}\p{Nd}])?"
# Field boundary of a quoted line: a space directly followed by a double quote.
FIELD_BOUNDARY = ' (?=")'
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"


def tokens(text: Column) -> Column:
    """Array of whitespace tokens, case and punctuation kept."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def normalize_word(token: Column) -> Column:
    """Strip non-letter, non-digit characters from both ends ('' when none left)."""
    return F.regexp_extract(token, WORD_CORE_PATTERN, 0)


def normalized_words(text: Column) -> Column:
    """Array of normalized words of a text: full Unicode lower-casing, edge
    stripping, empty words dropped. Lower-casing the whole text gives the same
    result as lower-casing each token, since case mapping never makes blanks."""
    words = F.transform(tokens(F.lower(text)), normalize_word)
    return F.filter(words, lambda w: w != F.lit(""))


def select_field(line: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a quoted, space-separated line, or the line
    itself when the index is negative or past the last field. The field loses
    control characters and spaces at both ends, then one enclosing pair of
    double quotes."""
    if index < 0:
        return line
    piece = F.get(F.split(line, FIELD_BOUNDARY, -1), index)
    trimmed = F.regexp_replace(piece, _CONTROL_EDGES, "")
    quoted = (F.length(trimmed) >= 2) & trimmed.startswith('"') & trimmed.endswith('"')
    unquoted = F.when(quoted, trimmed.substr(F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed)
    return F.coalesce(unquoted, line)
