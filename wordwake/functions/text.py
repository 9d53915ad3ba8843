"""Column expressions that extract terms, tokens and hashtags from post text.

* **Terms** are used for counting. They are whitespace-delimited and retain punctuation, so
  ``rain``, ``rain,`` and ``#rain`` are three distinct terms.
* **Tokens** are used for keyword matching. All three terms above contain the token ``rain``.
* **Hashtags** are the first word after each ``#``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# With the (?U) flag, \s matches Unicode whitespace. Also include the four ASCII information separators.
_SPACE = r"\s\x1C-\x1F"
_WORD = rf"(?U)[^{_SPACE}]+"
_HASHTAG = rf"(?U)#[{_SPACE}]*([^#{_SPACE}]+)"
_DANGLING_HASH = rf"(?U)#[{_SPACE}]*(?:#|\z)"
_SPACE_CHARACTERS = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())

# Use possessive quantifiers: a backtracking group overflows the JVM stack on very long words.
_TOKEN = r"(?:\pL+(?:['’.:]\pL+)*+|\pN+(?:['’.,;]\pN+)*+|_+)++"
# Equivalent fast path for lowercase ASCII text (the common case), avoiding expensive Unicode classes.
_ASCII_TOKEN = r"\w+(?:['.:,;](?:(?<=[a-z]['.:])(?=[a-z])|(?<=\d['.,;])(?=\d))\w+)*+"

# Sentinel that replaces all hashtags of a post containing a dangling "#".
NO_HASHTAGS = "nohashtags"


def words(text: Column | str) -> Column:
    """Split text on whitespace, preserving order, case and duplicates."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def terms(text: Column | str) -> Column:
    """Return the distinct lowercased words in the text."""
    return F.array_distinct(words(F.lower(text)))


def tokens(text: Column | str) -> Column:
    """Tokenize text into distinct lowercased sequences of letters, numbers and underscores.

    Tokens can span single internal punctuation marks, so ``rain's``, ``x.co`` and ``3,5`` are one token each.
    """
    ascii_tokens, unicode_tokens = (
        F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
        for pattern in (_ASCII_TOKEN, _TOKEN)
    )
    return F.array_distinct(
        F.when(_is_ascii(text), ascii_tokens).otherwise(unicode_tokens)
    )


def hashtags(text: Column | str) -> Column:
    """Extract the first word after each ``#``, preserving order, case, punctuation and duplicates."""
    return F.regexp_extract_all(text, F.lit(_HASHTAG), 1)


def has_dangling_hash(text: Column | str) -> Column:
    """Return whether any ``#`` has no word before the next ``#`` or the end of the text."""
    return F.regexp_like(text, F.lit(_DANGLING_HASH))


def counted_hashtags(text: Column | str) -> Column:
    """Return the hashtags to count for a post, or only `NO_HASHTAGS` if it has a dangling ``#``."""
    return F.when(has_dangling_hash(text), F.array(F.lit(NO_HASHTAGS))).otherwise(
        hashtags(text)
    )


def distinct_tags(tags: Column | str) -> Column:
    """Lowercase and deduplicate an array of tags, dropping nulls."""
    return F.array_distinct(
        F.transform(F.array_compact(tags), lambda tag: F.lower(tag))
    )


def strip_non_ascii(text: Column | str) -> Column:
    """Remove non-ASCII characters without transliterating them: ``São`` becomes ``So``."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(_is_ascii(text), text).otherwise(
        F.regexp_replace(text, r"[^\x00-\x7F]+", "")
    )


def trim_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_SPACE_CHARACTERS))


def place_label(name: Column | str, country_code: Column | str) -> Column:
    """Return the ASCII grouping key ``Name, CC`` for place counts, or null if either input is null."""
    return strip_non_ascii(F.concat(name, F.lit(", "), country_code))


def _is_ascii(text: Column | str) -> Column:
    return F.octet_length(text) == F.length(text)
