import os
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import rows, settings
from tests.llm.corpora import (
    documents,
    sort_rows,
    numbered,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wordwake.llm.columns import row_order_key
from wordwake.llm.token_store import TokenStore
from wordwake.workspace import materialize


def get_tokenizer_path(name="word_bpe_49k.json"):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize(
    "name, end_id", [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 70_000)]
)
def test_round_trip_matches_tokenizer_output(spark, tmp_path, name, end_id):
    edge_case_texts = [
        "It 's ΣΑΣ e \u0301 İ's a<|endoftext|>b <|ENDOFTEXT|>",
        "1 23\u2003x\x1c\x85y  \n z",
        "# #",
    ]
    data = make_edge_case_rows() + numbered(
        edge_case_texts + [generate_text(n, n) for n in range(200)]
    )
    docs_df = with_conflicting_columns(
        documents(spark, data), "ids start file split place"
    ).repartition(3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        TokenStore.write(
            docs_df, f"{tmp_path}/a store", get_tokenizer_path(name), end_id
        )
    store = TokenStore(spark, f"{tmp_path}/a store")
    actual = store.read().orderBy("start").collect()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text, _ in data
    ]
    assert sort_rows(
        (row.doc_id, unpack_token_ids(row)) for row in actual
    ) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in sort_rows(expected)
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(unpack_token_ids(row)) for row in actual)
    )
    assert len(store.manifest["shard_tokens"]) > 1


def get_stored_doc_order(docs_df, path):
    with settings(
        docs_df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = TokenStore.write(
            docs_df, str(path), get_tokenizer_path(), 2, order=row_order_key(docs_df)
        )
    return [doc_id for _, doc_id in rows(store.index(), "start", "doc_id")]


def test_store_preserves_row_order_regardless_of_file_sizes(spark, tmp_path):
    doc_ids = [n * 37 % 101 for n in range(300)]
    (tmp_path / "docs").mkdir()
    for part_number, part_doc_ids in [
        (7, doc_ids[:10]),
        (99_999, doc_ids[10:50]),
        (100_000, doc_ids[50:]),
    ]:
        table = pa.table(
            {
                "doc_id": part_doc_ids,
                "text": [generate_text(doc_id, 30) for doc_id in part_doc_ids],
            }
        )
        pq.write_table(
            table, tmp_path / f"docs/part-{part_number:05d}.parquet", row_group_size=20
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert (
            get_stored_doc_order(
                spark.read.parquet(f"{tmp_path}/docs"), tmp_path / "store"
            )
            == doc_ids
        )


def test_store_preserves_row_order_of_sorted_join(spark, tmp_path):
    docs_df = materialize(
        documents(spark, numbered(generate_text(n, 5) for n in range(50)))
    )
    joined_df = docs_df.join(materialize(docs_df.select("doc_id")), "doc_id").orderBy(
        F.desc("doc_id")
    )
    assert get_stored_doc_order(joined_df, tmp_path) == list(reversed(range(50)))


def test_short_document_is_stored_as_one_dictionary_compressed_frame(spark, tmp_path):
    docs_df = documents(spark, numbered(generate_text(n, 20) for n in range(3000)))
    store = TokenStore.write(
        docs_df,
        str(tmp_path),
        get_tokenizer_path(),
        2,
        sample_documents=500,
        dictionary_bytes=8192,
    )
    (target_row,) = store.read(F.col("doc_id") == 1234).collect()

    frame = (tmp_path / "shards" / target_row.file).read_bytes()[
        target_row.offset : target_row.offset + target_row.n_bytes
    ]
    decompressed = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.dictionary)
    ).decompress(frame)
    assert np.frombuffer(decompressed, "<u2").tolist() == unpack_token_ids(target_row)

    sample_rows = store.read(F.col("doc_id") % 7 == 0).collect()
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(unpack_token_ids(row), "<u2").tobytes()))
        for row in sample_rows
    )
    assert sum(row.n_bytes for row in sample_rows) < 0.85 * size_without_dictionary


def test_store_rejects_overwrite_and_mismatched_dictionary(spark, tmp_path):
    docs_df = documents(spark, numbered(["a"]))
    assert (
        TokenStore.write(docs_df, str(tmp_path), get_tokenizer_path(), 2).read().count()
        == 1
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, str(tmp_path), get_tokenizer_path(), 2)
    store = TokenStore(spark, str(tmp_path))
    store.dictionary = b"a made-up dictionary"
    with pytest.raises(Exception, match="not written with this store's dictionary"):
        store.read().collect()


def test_empty_table(spark, tmp_path):
    assert (
        TokenStore.write(documents(spark, []), str(tmp_path), get_tokenizer_path(), 2)
        .read()
        .count()
        == 0
    )
