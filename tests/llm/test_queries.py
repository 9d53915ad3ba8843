"""Tests for the predefined queries and the corpus pipeline on the sample corpus."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import read_table, rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_language_model import reference_unigram_scores
from tests.llm.test_quality_rules import BASE_STAT_COLUMNS, reference_statistics
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_components
from tests.llm.test_token_store import get_tokenizer_path
from tests.llm.test_url_filter import reference_verdict
from wordwake.llm import queries
from wordwake.llm.token_store import TokenStore
from wordwake.workspace import materialize, shared_folder


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_table(folder, "documents")
    )


@pytest.fixture(scope="module")
def items(folder):
    return [(row["item_id"], row["text"]) for row in read_table(folder, "benchmark")]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def get_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def passes_rules(text):
    n_words, *_, n_repeated = reference_statistics(text)
    return n_words >= 10 and 5 * n_repeated <= n_words


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, data_dir, query, label, folds, fold
):
    folder = str(data_dir / "sf0.1")
    true_labels = {row["doc_id"]: row[label] for row in read_table(folder, "labels")}
    predictions = rows(query(spark, folder))
    assert all(
        held_out == (get_fold(doc_id, folds) == fold)
        for doc_id, held_out, *_ in predictions
    )
    confusion_matrix = Counter(
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in predictions
        if held_out and doc_id in true_labels
    )
    for actual in (0, 1):
        assert confusion_matrix[actual, actual] >= 0.9 * (
            confusion_matrix[actual, 0] + confusion_matrix[actual, 1]
        )


def test_benchmark_overlap(spark, folder, texts, items):
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()),
            contaminated,
        )
        for doc_id, n_words, n_matched, item_ids, contaminated in reference_contamination(
            texts, items
        )
    ]
    assert (
        rows(queries.benchmark_overlap(spark, folder).drop("longest_match")) == expected
    )


def test_token_ids(spark, folder, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    start = 0
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert rows(queries.token_ids(spark, folder).drop("n_bytes")) == expected


def test_simhash_components(spark, folder, texts):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(texts)
    ]
    assert rows(queries.simhash_components(spark, folder)) == expected


def test_url_verdicts(spark, folder):
    def get_expected_verdict(url):
        host, path, rule, rule_verdict = reference_verdict(url, queries.URL_RULES)
        blocklist_verdict = reference_verdict(
            url, [(domain, "", "block") for domain in queries.BLOCKED_DOMAINS]
        )[-1]
        return host, path, rule, rule_verdict if rule else blocklist_verdict

    expected = sorted(
        (row["page_id"], *get_expected_verdict(row["url"]))
        for row in read_table(folder, "pages")
    )
    assert rows(queries.url_verdicts(spark, folder).drop("listed")) == expected


def test_repeated_passages(spark, folder, texts):
    expected = [
        (*counts, len(spans), sha256(deduped_text))
        for *counts, spans, deduped_text in reference_remove_repeats(texts, 400)
    ]
    assert rows(queries.repeated_passages(spark, folder)) == expected


def test_rule_verdicts(spark, folder, texts):
    expected = [
        (
            doc_id,
            *reference_statistics(text),
            not passes_rules(text),
            passes_rules(text),
        )
        for doc_id, text in texts
    ]
    assert (
        rows(
            queries.rule_verdicts(spark, folder),
            "doc_id",
            *BASE_STAT_COLUMNS,
            "base_failed",
            "kept",
        )
        == expected
    )


def test_language_model_scores(spark, folder, texts):
    scores_df = materialize(queries.language_model_scores(spark, folder))
    train_rows = [row for row in texts if get_fold(row[0], 5) != 1]
    assert rows(
        scores_df, "doc_id", "n_tokens", "n_known", "base_score"
    ) == reference_unigram_scores(train_rows, texts)
    (_, train_tokens, n_tokens, _, _), (_, _, _, base_score, neural_score) = rows(
        scores_df.groupBy("held_out", "train_tokens").sum(
            "n_tokens", "base_score", "score"
        )
    )
    assert train_tokens == n_tokens
    assert neural_score > base_score


def test_each_stage_consumes_previous_stage_output(spark, folder, items):
    docs_df, stage_inputs = queries.read_table(spark, folder, "documents"), []
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage_inputs.append([(row.doc_id, row.text) for row in docs_df.collect()])
        docs_df = stage(spark, materialize(docs_df), folder)
    raw, filtered, deduped, decontaminated, mixed = stage_inputs

    assert sorted(filtered) == sorted(row for row in raw if passes_rules(row[1]))
    assert sorted(doc_id for doc_id, _ in deduped) == [
        doc_id
        for doc_id, _, component_id in reference_components(filtered)
        if doc_id == component_id
    ]
    assert sorted(doc_id for doc_id, _ in decontaminated) == [
        row[0] for row in reference_contamination(deduped, items) if not row[-1]
    ]
    assert (
        len(raw)
        > len(filtered)
        > len(deduped)
        > len(decontaminated)
        == pytest.approx(len(mixed), rel=0.1)
    )
    assert set(mixed) < set(decontaminated)
    assert [row.doc_id for row in docs_df.orderBy("start").collect()] == [
        doc_id for doc_id, _ in mixed
    ]


def test_cli_writes_token_store_and_leaves_no_corpus_copy(
    spark, data_dir, tmp_path, capsys
):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_files = set(shared_dir.rglob("*.parquet"))
    corpus_pipeline.main([str(data_dir / "sf0.001"), str(tmp_path)])

    doc_ids = [
        doc_id
        for _, doc_id in rows(
            TokenStore(spark, str(tmp_path)).index(), "start", "doc_id"
        )
    ]
    assert f"of {len(doc_ids)} documents" in capsys.readouterr().out
    assert doc_ids != sorted(doc_ids)
    assert not any(
        "text" in pq.read_schema(file).names
        for file in set(shared_dir.rglob("*.parquet")) - existing_files
    )


@pytest.mark.parametrize("empty", [True, False])
def test_stages_handle_edge_cases_conflicting_columns_and_empty_tables(
    spark, folder, empty
):
    data = (
        []
        if empty
        else make_edge_case_rows()
        + [(n, generate_text(n + 10, 40), "ab"[n % 2]) for n in range(30)]
    )
    docs_df = with_conflicting_columns(
        documents(spark, data), "kept fingerprint contaminated copy start rank place"
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
    assert (docs_df.count() > 0) == bool(data)
