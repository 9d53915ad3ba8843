"""Regex-free Python reference implementation of the matching and counting rules, used to verify Spark results."""

from collections import Counter, defaultdict
from functools import cache
from unicodedata import category

from tests.helpers import read_table

JOINERS = {"L": "'’.:", "N": "'’.,;"}


@cache
def tokens(text: str | None) -> frozenset[str]:
    padded = f" {(text or '').lower()} "
    normalized_chars = []
    for prev_char, char, next_char in zip(padded, padded[1:], padded[2:]):
        prev_category = category(prev_char)[0]
        is_joiner = prev_category == category(next_char)[0] and char in JOINERS.get(
            prev_category, ""
        )
        normalized_chars.append(
            char if category(char)[0] in "LN" or char == "_" or is_joiner else " "
        )
    return frozenset("".join(normalized_chars).split())


class Tables:
    """In-memory tables loaded from a dataset directory."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.flat = read_table(folder, "flat_posts")
        self.archived = read_table(folder, "archived_posts")
        self.stop = {row["line"].strip() for row in read_table(folder, "stop_lines")}
        requests = read_table(folder, "keyword_requests")
        self.keywords = {
            word for request in requests for word in (request["words"] or "").split()
        }

    def terms(self, post: dict) -> set[str]:
        return set((post["text"] or "").lower().split()) - self.stop

    def matches(self, posts: list[dict]) -> dict[str, list[dict]]:
        """Group posts by matching keyword, omitting keywords with no matches."""
        keywords_by_token = defaultdict(set)
        posts_by_keyword = defaultdict(list)
        for keyword in self.keywords:
            for token in tokens(keyword):
                keywords_by_token[token].add(keyword)
        for post in posts:
            for keyword in {
                keyword
                for token in tokens(post["text"])
                for keyword in keywords_by_token.get(token, ())
            }:
                posts_by_keyword[keyword].append(post)
        return posts_by_keyword

    def term_counts(self, posts: list[dict]) -> Counter:
        return Counter(term for post in posts for term in self.terms(post))
