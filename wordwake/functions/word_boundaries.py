"""A tokenizer that follows Unicode's default word boundaries (UAX #29), as search engines do.

It differs from the standard `wordwake.functions.text.tokens` on anything but plain space-delimited text:

* combining marks and format characters stay attached to the preceding letter;
* each Han ideograph and each Hiragana character is a token, so keywords match in text without spaces;
* a run of Katakana, or of Thai, Lao, Khmer or Myanmar, is a token that ends at the script boundary;
* a token longer than `MAX_TOKEN_LENGTH` is split into chunks of that length, all of which are kept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TOKEN_LENGTH = 255

# Character classes of the Word_Break property.
_EXTEND_OR_FORMAT = r"[\pM\p{Cf}&&[^\u200B]]*+"
_SINGLE_CHAR_SCRIPTS = r"\p{IsHan}\p{IsHiragana}"
_KATAKANA = r"\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70\uFF9E\uFF9F"
_UNSPACED_SCRIPTS = r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}"
_MID_LETTER_OR_NUMBER = r"'.\u2018\u2019\u2024\uFE52\uFF07\uFF0E"
_MID_LETTER = r":\u00B7\u0387\u055F\u05F4\u2027\uFE13\uFE55\uFF1A"
_MID_NUMBER = r",;\u037E\u0589\u060C\u060D\u066C\u07F8\u2044\uFE50\uFE54\uFF0C\uFF1B"

_LETTERS = rf"(?:[\pL\p{{Nl}}&&[^{_SINGLE_CHAR_SCRIPTS}{_KATAKANA}{_UNSPACED_SCRIPTS}]]+{_EXTEND_OR_FORMAT})++"
_DIGITS = rf"(?:\p{{Nd}}+{_EXTEND_OR_FORMAT})++"
_LETTER_JOINER = rf'(?:[{_MID_LETTER_OR_NUMBER}{_MID_LETTER}]{_EXTEND_OR_FORMAT}|"(?<=\p{{IsHebrew}}")(?=\p{{IsHebrew}}))'
_DIGIT_JOINER = rf"[{_MID_LETTER_OR_NUMBER}{_MID_NUMBER}]{_EXTEND_OR_FORMAT}"
_ALPHANUMERIC = rf"(?:{_LETTERS}(?:{_LETTER_JOINER}{_LETTERS})*+|{_DIGITS}(?:{_DIGIT_JOINER}{_DIGITS})*+)++"
_STEM = rf"(?:{_ALPHANUMERIC}|(?:[{_KATAKANA}]+{_EXTEND_OR_FORMAT})++)"
_CONNECTORS = rf"(?:\p{{Pc}}+{_EXTEND_OR_FORMAT})++"

_TOKEN = "|".join(
    [
        rf"(?:{_STEM}|{_CONNECTORS}{_STEM}?+)(?:{_CONNECTORS}{_STEM}?+)*+",
        rf"[{_SINGLE_CHAR_SCRIPTS}]{_EXTEND_OR_FORMAT}",
        rf"[{_UNSPACED_SCRIPTS}&&[\pL\pM]]+{_EXTEND_OR_FORMAT}",
    ]
)


def boundary_tokens(text: Column | str) -> Column:
    """Split text on Unicode word boundaries and return the distinct lowercase tokens."""
    joined_tokens = F.array_join(
        F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0), " "
    )
    return F.array_distinct(
        F.regexp_extract_all(joined_tokens, F.lit(f"[^ ]{{1,{MAX_TOKEN_LENGTH}}}"), 0)
    )
