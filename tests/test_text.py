from itertools import product

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import make_df, read_table, rows
from wordwake.functions import text
from wordwake.functions.word_boundaries import boundary_tokens
from wordwake.plans.matching import match_word_boundaries

EDGE_CASE_CHARACTERS = "aZéЖ𝐚17½_'’.:,;#-! \t\n\x1c\x85\xa0\u2028\u200b\u0301😂"


def apply_column_function(spark, function, values):
    numbered = make_df(spark, "n int, text string", list(enumerate(values)))
    return [
        result
        for _, result in rows(
            numbered.select("n", function(F.col("text")).alias("result"))
        )
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=20), min_size=50, max_size=100))
def test_text_is_taken_apart_as_plain_python_would(spark, texts):
    def parts(column):
        functions = (
            text.tokens,
            text.words,
            text.hashtags,
            text.has_dangling_hash,
            text.trim_space,
        )
        return F.struct(
            *[function(column).alias(function.__name__) for function in functions]
        )

    for value, found in zip(texts, apply_column_function(spark, parts, texts)):
        after_hashes = [piece.split() for piece in value.split("#")[1:]]
        assert sorted(found["tokens"]) == sorted(brute_force.tokens(value))
        assert found["words"] == value.split()
        assert found["hashtags"] == [piece[0] for piece in after_hashes if piece]
        assert found["has_dangling_hash"] == ([] in after_hashes)
        assert found["trim_space"] == value.strip()


@pytest.mark.parametrize("ending", ["", " é"], ids=["ascii", "unicode"])
def test_every_short_mix_of_letters_digits_and_marks_is_tokenized_by_the_rule(
    spark, ending
):
    texts = [
        "".join(characters) + ending for characters in product("A1_.:, ", repeat=5)
    ]
    assert list(
        map(frozenset, apply_column_function(spark, text.tokens, texts))
    ) == list(map(brute_force.tokens, texts))


def test_terms_keep_punctuation_and_tokens_do_not(spark):
    post = ["Rain rain, #RAIN rain", None]
    assert apply_column_function(spark, text.terms, post) == [
        ["rain", "rain,", "#rain"],
        None,
    ]
    assert apply_column_function(spark, text.tokens, post) == [["rain"], None]


def test_a_dangling_hash_replaces_all_tags_of_the_post(spark):
    cases = {
        "go #Rain, now": ["Rain,"],
        "#a#b #a": ["a", "b", "a"],
        "# spaced tag": ["spaced"],
        "none": [],
        "#a end #": ["nohashtags"],
        "##x": ["nohashtags"],
    }
    assert apply_column_function(spark, text.counted_hashtags, cases) == list(
        cases.values()
    )


def test_place_labels_lose_non_ascii_letters_and_keep_nulls(spark):
    labels = apply_column_function(
        spark,
        lambda name: text.place_label(name, F.lit("BR")),
        ["São Paulo", "東京", None],
    )
    assert labels == ["So Paulo, BR", ", BR", None]


@pytest.mark.parametrize(
    "word",
    ["x" * 200_000, "a.b" * 60_000, "a1_" * 60_000],
    ids=["plain", "dotted", "mixed"],
)
def test_a_huge_word_is_tokenized_whole(spark, word):
    assert apply_column_function(spark, text.tokens, [word, f"é{word}"]) == [
        [word],
        [f"é{word}"],
    ]
    pieces = {word[start : start + 255] for start in range(0, len(word), 255)}
    assert set(apply_column_function(spark, boundary_tokens, [word])[0]) == pieces


def test_word_boundaries_in_other_scripts(spark):
    cases = {
        "東京の雨rain": ["東", "京", "の", "雨", "rain"],
        "タワーtower": ["タワー", "tower"],
        "ฝนตกหนักrain": ["ฝนตกหนัก", "rain"],
        "Cafe\u0301 हिन्दी": ["cafe\u0301", "हिन्दी"],
        "soft\u00adware zero\u200bwidth": ["soft\u00adware", "zero", "width"],
        'צה"ל say"so': ['צה"ל', "say", "so"],
        "!!! 😂": [],
    }
    assert apply_column_function(spark, boundary_tokens, cases) == list(cases.values())


def test_word_boundary_matches_agree_with_an_independent_segmenter(spark, awkward_dir):
    def segments(value):
        pieces = regex.split(r"(?wV1)\b", (value or "").lower())
        return {piece for piece in pieces if regex.search(r"\w", piece)}

    expected = {
        (post["post_id"], word)
        for word in brute_force.Tables(awkward_dir).keywords
        for post in read_table(awkward_dir, "archived_posts")
        if segments(word) & segments(post["text"])
    }
    assert rows(match_word_boundaries(spark, awkward_dir)) == sorted(expected)
