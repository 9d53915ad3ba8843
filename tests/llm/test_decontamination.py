import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tests.helpers import make_df, get_physical_plan, rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    lowered,
    numbered,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wordwake.llm.decontamination import with_contamination, decontaminate
from wordwake.llm.suffix_array import SuffixArray

BENCHMARK_SCHEMA = "item_id long, text string"
SUMMARY_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def reference_contamination(data, benchmark_items, window=13):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for start in range(max(len(words) - window + 1, 1)):
                ngram_index[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))

    def summarize_overlap(words):
        spans = [
            (n, n + size) for size in ngram_sizes for n in range(len(words) - size + 1)
        ]
        spans = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        n_hit = len({n for start, end in spans for n in range(start, end)})
        item_ids = {
            str(n)
            for start, end in spans
            for n in ngram_index[words[start:end]]
            if n is not None
        }
        return (
            len(words),
            n_hit,
            sorted(item_ids),
            n_hit > 0 and 20 * n_hit >= len(words),
        )

    return sort_rows(
        (doc_id, *summarize_overlap(tokenize(text))) for doc_id, text, *_ in data
    )


@settings(deadline=None)
@given(strategies.lists(strategies.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert SuffixArray(np.array(symbols)).order.tolist() == sorted(
        range(len(symbols)), key=lambda n: symbols[n:]
    )


@pytest.mark.parametrize("block_bytes", [2**20, 700])
def test_contamination_matches_reference_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(0)

    def generate_random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "b", "é"]) + rng.choice(" -_\n")
            for _ in range(n_words)
        )

    benchmark_items = [(n, generate_random_text(rng.randint(4, 14))) for n in range(30)]
    benchmark_items += [
        (2, generate_text(1, 90)[:200]),
        (None, generate_text(3, 20)),
        (40, None),
        (41, "..."),
    ]
    benchmark_items += [(42, "one"), (43, "so on " * 9)] * 2
    data = (
        numbered(generate_random_text(rng.randrange(60)) for _ in range(300))
        + make_edge_case_rows()
    )
    docs = with_conflicting_columns(documents(spark, data), "matches n_hit")
    result_df = with_contamination(
        docs,
        make_df(spark, BENCHMARK_SCHEMA, benchmark_items),
        window=6,
        block_bytes=block_bytes,
    )
    assert rows(result_df, *SUMMARY_COLUMNS) == reference_contamination(
        data, benchmark_items, 6
    )


def test_longest_matches_are_located_and_never_cross_documents(spark):
    item_words = [f"w{n}" for n in range(30)]
    doc_words = [
        ["x", "y", *item_words[5:25], "z", *item_words[:13]],
        item_words[:12],
        item_words[12:24],
    ]
    result_df = with_contamination(
        documents(spark, numbered(map(" ".join, doc_words))),
        make_df(spark, BENCHMARK_SCHEMA, [(7, " ".join(item_words))]),
    )
    first_row, *other_rows = result_df.orderBy("doc_id").collect()
    assert [tuple(match) for match in first_row.matches] == [
        (2, 20, "7", 5),
        (23, 13, "7", 0),
    ]
    assert [row.longest_match for row in (first_row, *other_rows)] == [20, 0, 0]
    assert "Exchange" not in get_physical_plan(result_df)


def test_removes_documents_at_five_percent_overlap(spark):
    docs = with_conflicting_columns(
        documents(spark, numbered(["leak" + " x" * 19, "leak" + " x" * 20, None])),
        "contaminated",
    )
    clean_df = decontaminate(docs, make_df(spark, BENCHMARK_SCHEMA, [(1, "Leak!")]))
    assert clean_df.columns == docs.columns
    assert rows(clean_df, "doc_id", "contaminated") == [(1, "mine"), (2, "mine")]


def test_empty_tables(spark):
    assert (
        with_contamination(
            documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    result_df = with_contamination(
        documents(spark, numbered(["a b"])), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert rows(result_df, *SUMMARY_COLUMNS) == [(0, 2, 0, [], False)]
    assert (
        decontaminate(
            documents(spark, numbered([None])),
            make_df(spark, BENCHMARK_SCHEMA, [(1, "a")]),
        ).count()
        == 1
    )
