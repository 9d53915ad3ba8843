import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.helpers import make_df, get_physical_plan, rows, settings
from tests.llm.corpora import (
    documents,
    sort_rows,
    lowered,
    numbered,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from wordwake.llm.simhash import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicates,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = split_words(lowered(text))
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_components(data):
    fingerprints = [reference_fingerprint(text) for _, text, *_ in data]
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(components, 2):
        if hamming_distance(left, right) <= 2:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    doc_fingerprints = [
        (row[0], fingerprint)
        for row, fingerprint in zip(data, fingerprints)
        if row[0] is not None
    ]
    return sort_rows(
        (
            row[0],
            fingerprint,
            min(
                (
                    doc_id
                    for doc_id, other in doc_fingerprints
                    if other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for row, fingerprint in zip(data, fingerprints)
    )


@pytest.fixture(scope="module")
def corpus():
    near_duplicates = [
        generate_text(n % 5, 900) + " " + generate_text(n, n % 7) for n in range(60)
    ]
    return (
        numbered(
            [*near_duplicates, generate_text(0, 900).replace("ba", "BA"), "two words"]
        )
        + make_edge_case_rows()
    )


def test_components_match_reference(spark, corpus):
    expected = reference_components(corpus)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 5
    assert (
        rows(
            find_near_duplicates(
                with_conflicting_columns(documents(spark, corpus), "fingerprint member")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "max_distance, crowd",
    [(0, None), (1, None), (2, None), (2, 3), (3, None), (4, None)],
)
def test_finds_all_similar_pairs_in_skewed_buckets(spark, max_distance, crowd):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)]
    bit_positions = [0, 1, 20, 21, 22, 30, 31, 32, 33, 42, 43, 62, 63]
    flip_masks = [
        sum(1 << n for n in rng.sample(bit_positions, rng.randrange(5)))
        for _ in range(400)
    ]
    fingerprints = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert (
        rows(
            find_similar_pairs(
                make_df(spark, "fingerprint long", zip(fingerprints)),
                max_distance,
                crowd,
            )
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_component(spark):
    data = [
        *make_edge_case_rows(),
        (None, generate_text(1, 90), "copy without an id"),
        (7, generate_text(2, 90).replace("a", "A"), "c"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, data), "fingerprint member first"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [None, None, -(2**62), 7, 9001, 9004, 9005, 9006, 9007, 9008, 9009]
    assert rows(deduped_df, "doc_id", "member") == [
        (doc_id, "mine") for doc_id in expected_ids
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            len(
                re.findall(
                    r"Exchange\nInput .*(row|valueSet)#", get_physical_plan(deduped_df)
                )
            )
            == 1
        )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
