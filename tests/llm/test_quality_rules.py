import random
from collections import Counter

import pytest

from tests.helpers import make_df, rows, settings
from tests.llm.corpora import (
    documents,
    sort_rows,
    numbered,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from wordwake.llm.quality_rules import (
    fit_beta_prior,
    compute_host_verdicts,
    with_quality_verdicts,
    filter_by_quality,
)
from wordwake.llm.statistics import with_statistics
from wordwake.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(zip(*(words[n:] for n in range(5))))
    repeated_positions = {
        n + k
        for n in range(len(words) - 4)
        if ngram_counts[tuple(words[n : n + 5])] > 1
        for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A", "\n", "\r\n", " ", "#", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    data = numbered(texts) + make_edge_case_rows()
    expected = sort_rows(
        (doc_id, *reference_statistics(text)) for doc_id, text, _ in data
    )
    assert (
        rows(with_statistics(documents(spark, data)), "doc_id", *BASE_STAT_COLUMNS)
        == expected
    )


def test_values_at_threshold_pass(spark):
    filler = [f"w{n}" for n in range(40)]
    wrap_in_repeated_ngram = "a b c d e {} a b c d e".format
    texts = [
        " ".join(filler[:9]),
        " ".join(filler[:10]),
        wrap_in_repeated_ngram(" ".join(filler)),
        wrap_in_repeated_ngram(" ".join(filler[1:])),
    ]
    verdicts_df = with_quality_verdicts(
        with_statistics(documents(spark, numbered(texts, None)))
    )
    expected = [(0, True, False), (1, False, True), (2, False, True), (3, True, False)]
    assert rows(verdicts_df, "doc_id", "base_failed", "kept") == expected


@pytest.fixture(scope="module")
def hosts():
    """Return documents from 30 good hosts, a spam farm with a few good pages, and a small host failing 2 of 3 pages."""
    counts = {f"sound{n}": (40 - n % 4, n % 4) for n in range(30)} | {
        "farm": (4, 36),
        "small": (1, 2),
    }
    pages = [
        (text, host)
        for host, (n_good, n_bad) in counts.items()
        for text in [generate_text(1, 30)] * n_good + ["buy now"] * n_bad
    ]
    return [(doc_id, *page) for doc_id, page in enumerate(pages)]


def test_rejects_entire_spam_host_but_not_host_with_small_sample(spark, hosts):
    stats_df = with_statistics(documents(spark, hosts))
    verdicts = {row.host: row for row in compute_host_verdicts(stats_df).collect()}
    assert [host for host, row in verdicts.items() if row.rejected] == ["farm"]
    assert (verdicts["small"].too_short, verdicts["small"].documents) == (2, 3)
    expected = [row for row in hosts if row[1] != "buy now" and row[2] != "farm"]
    with settings(spark, {BROADCAST_BYTES_SETTING: "0", HOT_KEY_ROWS_SETTING: "7"}):
        filtered_df = filter_by_quality(
            with_conflicting_columns(documents(spark, hosts), "kept")
        )
        assert rows(filtered_df, "doc_id", "text", "source") == expected


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(1)
    host_sizes = [rng.randint(1, 200) for _ in range(4000)]
    host_counts = [
        (n, rng.binomialvariate(n, rng.betavariate(2, 8))) for n in host_sizes
    ]
    assert fit_beta_prior(
        make_df(spark, "documents long, failed long", host_counts)
    ) == pytest.approx((2, 8), rel=0.1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = numbered([generate_text(5, 40)] * 9, "a") + numbered(
        [generate_text(6, 40)] * 9, "b"
    )
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + valid_rows), "kept host n_words"
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    expected_ids = [None, None, 9006, 9008, 9008, 9009, 9009]
    assert rows(
        filtered_df.filter("doc_id is null or abs(doc_id) > 9"), "doc_id", "kept"
    ) == [(doc_id, "mine") for doc_id in expected_ids]
    assert (
        with_quality_verdicts(with_statistics(docs)).filter("kept").count()
        == len(expected_ids) + 18
    )


def test_empty_table(spark):
    assert filter_by_quality(documents(spark, [])).count() == 0
