"""Build a token store from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Every stage but the last returns
rows of `docs` with all columns unchanged, regardless of column names, and returns empty output for empty input.
All stages process texts of any length without truncation.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwake.llm import mixing
from wordwake.llm.columns import row_order_key
from wordwake.llm.decontamination import decontaminate
from wordwake.llm.quality_rules import filter_by_quality
from wordwake.llm.queries import read_table, stored_tokens
from wordwake.llm.simhash import drop_near_duplicates
from wordwake.session import build_session
from wordwake.sources.files import Folder
from wordwake.workspace import new_folder, temporary_steps


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive or from a rejected source.

    Rows with a null source are evaluated individually. IDs are ignored, so duplicate rows are kept or dropped together.
    """
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, linked at Hamming distance <= 2).

    Null and empty texts form one cluster. Null IDs sort last, and duplicate rows or IDs are reduced to exactly one row.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in `sf_dir`.

    Null and empty texts are kept. IDs are ignored, so duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size.

    Null is treated as its own source, and duplicate rows get the same number of copies.
    """
    return mixing.resample(docs, mixing.compute_temperature_weights(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write each row's token IDs to a new `store`, by default in the shared directory, and read them back.

    The store preserves the order of `docs`, so a trainer that reads the shards sequentially sees the shuffled
    order from the mixing stage. Null IDs and duplicate rows are stored like any other row, and a null or empty text
    is encoded as just the end-of-document token.
    """
    return stored_tokens(docs, store, row_order_key(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the index of the resulting token `store`.

    Each stage's output is materialized in the shared directory and read back. Once it is written, the stage's
    temporary tables and the previous stage's output are deleted, so copies of the corpus do not accumulate.
    """
    stages = dict(STAGES) | (
        {"token_output": partial(write_tokens, store=store)} if store else {}
    )
    output_dir = Folder(spark, new_folder(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    previous_stage_name = None
    for stage_name, stage in stages.items():
        with temporary_steps(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(output_dir / stage_name)
        if previous_stage_name:
            output_dir.remove(previous_stage_name)
        docs = spark.read.schema(stage_df.schema).parquet(output_dir / stage_name)
        previous_stage_name = stage_name
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a corpus folder into a token store."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="new folder for the token store")
    args = parser.parse_args(argv)
    index_df = run(
        SparkSession.getActiveSession() or build_session(), args.corpus, args.store
    )
    doc_count, token_count = index_df.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"stored {token_count or 0} tokens of {doc_count} documents in {args.store}")


if __name__ == "__main__":
    main()
