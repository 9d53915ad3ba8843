import random
import re

import pytest

from tests.helpers import make_df, get_physical_plan, rows
from tests.llm.corpora import sort_rows, lowered, with_conflicting_columns
from wordwake.llm.queries import URL_RULES
from wordwake.llm.url_filter import MAX_INDEX_BYTES, DigestIndex, classify_urls

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string"
VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")

parametrize_index_size = pytest.mark.parametrize(
    "max_bytes", [MAX_INDEX_BYTES, 10], ids=["replicated", "too_large_to_replicate"]
)


def reference_verdict(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lowered(host)
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@parametrize_index_size
def test_classifies_example_urls(spark, max_bytes):
    # All URLs are fictional.
    cases = [
        (
            "HTTP://Blog.Example.ORG/es/x?y#z",
            "blog.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("http://m.spam.example.com", "m.spam.example.com", "", None, "block"),
        (
            "http://m.spam.example.com/fr/",
            "m.spam.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        (
            "://É.com/de/" + "\n" * 50_000,
            "É.com",
            "/de/" + "\n" * 50_000,
            "com/de/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [(None, case[0]) for case in cases]),
        "host rule verdict",
    )
    blocklist = DigestIndex.build(
        make_df(spark, RULES_SCHEMA, [("Spam.example.com", None, "block")]), max_bytes
    )
    classified_df = classify_urls(
        pages_df,
        DigestIndex.build(make_df(spark, RULES_SCHEMA, URL_RULES), max_bytes),
        blocklist,
    )
    assert rows(classified_df, "url", *VERDICT_COLUMNS[1:]) == sort_rows(cases)
    assert (
        ("Exchange" not in get_physical_plan(classified_df))
        == blocklist.replicated
        == (max_bytes == MAX_INDEX_BYTES)
    )


@parametrize_index_size
@pytest.mark.parametrize("digest_bits", [64, 3])
def test_matches_reference_with_multiple_index_files_and_hash_collisions(
    spark, digest_bits, max_bytes
):
    rng = random.Random(digest_bits)

    def generate_host_and_path(num_labels):
        return ".".join(rng.choices("abcé", k=num_labels)), "".join(
            rng.choices(["/x", "/é", "/"], k=rng.randrange(4))
        )

    rules = [
        (*generate_host_and_path(rng.randint(2, 4)), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    pages = [
        (page_id, "ftp://" + "".join(generate_host_and_path(rng.randint(1, 5))))
        for page_id in range(1500)
    ]
    index = DigestIndex.build(
        make_df(spark, RULES_SCHEMA, rules),
        max_bytes,
        file_bytes=2000,
        digest_bits=digest_bits,
    )
    assert len(index.files) > 1
    expected = [(page_id, *reference_verdict(url, rules)) for page_id, url in pages]
    assert (
        rows(
            classify_urls(make_df(spark, PAGES_SCHEMA, pages), index), *VERDICT_COLUMNS
        )
        == expected
    )


def test_handles_invalid_rules_and_empty_tables(spark):
    index = DigestIndex.build(
        make_df(
            spark,
            RULES_SCHEMA,
            [(None, "/", "block"), ("", "", "block"), ("a", "/", None)],
        )
    )
    assert rows(
        classify_urls(make_df(spark, PAGES_SCHEMA, [(1, "x://a/")]), index),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    assert classify_urls(make_df(spark, PAGES_SCHEMA, []), index).count() == 0


def test_oversized_index_is_not_replicated_to_executors(spark):
    index = DigestIndex.build(make_df(spark, RULES_SCHEMA, URL_RULES), max_bytes=10)
    assert not any(
        file.name in distributed_path
        for file in index.files
        for distributed_path in spark.sparkContext.listFiles
    )
    assert classify_urls(make_df(spark, PAGES_SCHEMA, []), index).count() == 0
