import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import get_physical_plan, rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    numbered,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wordwake.llm import repeats
from wordwake.llm.repeats import remove_repeats, remove_indexed_repeats
from wordwake.llm.suffix_index import SuffixIndex


def reference_remove_repeats(data, size):
    texts = [(text or "").encode() for _, text, *_ in data]
    windows = [
        [hash(text[n : n + size]) for n in range(len(text) - size + 1)]
        for text in texts
    ]
    counts = Counter(window for own in windows for window in own)

    def removal(text, own):
        removed = np.zeros(len(text), bool)
        for start in (start for start, window in enumerate(own) if counts[window] > 1):
            removed[start : start + size] = True
        edges = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in edges]
        return (
            len(text),
            int(removed.sum()),
            spans,
            np.frombuffer(text, np.uint8)[~removed].tobytes(),
        )

    return sort_rows(
        (row[0], *removal(text, own)) for row, text, own in zip(data, texts, windows)
    )


def test_passages_near_copies_and_odd_rows_equal_brute_force(spark):
    passage = "".join(random.Random(0).choices("abcdefgh ", k=1000))
    texts = [f"{n}<{passage[:400]}>{n}" for n in range(3)] + [
        f"{n}{passage[500:899]}{n}" for n in range(3)
    ]
    texts += [
        generate_text(n, 50) + generate_text(77, 100) + generate_text(n + 50, 50)
        for n in range(10, 30)
    ]
    texts += [
        generate_text(88, 600).replace(f" {word} ", " ? ") for word in ("ba", "ke", "é")
    ]
    texts += [
        generate_text(99, 90) * 2,
        "y" * 400,
        "z" * 401,
        passage[400:700],
        passage[700:],
    ]
    data = numbered(texts) + make_edge_case_rows()
    found = rows(
        remove_repeats(
            with_conflicting_columns(documents(spark, data), "document spans kept")
        )
    )
    assert found == reference_remove_repeats(data, 400)
    assert [row[2] for row in found if row[0] in (0, 3)] == [402, 0]


@pytest.mark.parametrize("size", [9, 70])
def test_batches_merge_geometrically_and_an_index_can_be_reopened(
    spark, tmp_path, size
):
    draw = random.Random(size)
    pieces = ["".join(draw.choices("ab\0é", k=size // 3)) for _ in range(12)]
    data = numbered(
        "".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(150)
    )
    levels = []
    for batch in range(5):
        if batch in (0, 3):
            index = SuffixIndex(spark, f"{tmp_path}/an index", size, buckets=2)
        index.add(documents(spark, data[batch::5]))
        levels.append(list(index.levels.values()))
    assert levels == [[1], [2], [2, 1], [4], [4, 1]]

    expected = reference_remove_repeats(data, size)
    assert (
        0.1 < sum(row[2] for row in expected) / sum(row[1] for row in expected) < 0.95
    )
    for crowd in (1000, 2):
        assert (
            rows(remove_indexed_repeats(documents(spark, data), index, crowd))
            == expected
        )


def test_only_the_edges_of_a_crowded_passage_are_compared_window_by_window(
    spark, tmp_path, monkeypatch
):
    passage, windows = generate_text(77, 110), {}
    texts = [
        generate_text(n, 80)
        + passage[n % 7 : len(passage) - n % 23]
        + generate_text(n + 500, 80)
        for n in range(100, 300)
    ]
    data = numbered(texts) + numbered(texts[:5])
    index = SuffixIndex(spark, str(tmp_path), buckets=2)
    index.add(documents(spark, data))

    def count_windows(compare):
        def counting(stretches, size):
            windows[compare.__name__] = sum(
                len(row.stretch) - size + 1 for row in stretches.collect()
            )
            return compare(stretches, size)

        monkeypatch.setattr(repeats, compare.__name__, counting)

    count_windows(repeats._compare_runs)
    count_windows(repeats._compare_windows)
    assert rows(
        remove_indexed_repeats(documents(spark, data), index, crowd=10)
    ) == reference_remove_repeats(data, 400)
    assert 0 < windows["_compare_windows"] < windows["_compare_runs"] / 4


def test_levels_are_scanned_and_merged_without_a_shuffle(spark, tmp_path, monkeypatch):
    index = SuffixIndex(spark, str(tmp_path), buckets=2)
    shuffles = []
    write = DataFrameWriter.__init__

    def watching(writer, written):
        shuffles.append(get_physical_plan(written).count(") Exchange"))
        write(writer, written)

    index.add(documents(spark, numbered([generate_text(1, 200)])))
    monkeypatch.setattr(DataFrameWriter, "__init__", watching)
    index.add(documents(spark, numbered([generate_text(1, 200)])))
    assert dict(zip(["sort", "scan", "merge"], shuffles)) == {
        "sort": 1,
        "scan": 0,
        "merge": 0,
    }


def test_empty_table(spark):
    assert remove_repeats(documents(spark, []), batches=2).count() == 0
