"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every
stage except the last is a row filter that preserves all columns, regardless of name. Null and
duplicate ids are allowed, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import packing
from quotemill.llm.corpus import read_table
from quotemill.llm.decontamination import Benchmark, drop_contaminated
from quotemill.llm.exact_dedup import drop_exact_duplicates
from quotemill.llm.jaccard_join import drop_near_duplicates
from quotemill.llm.language_id import (
    filter_by_language_confidence,
    train_language_model,
)
from quotemill.llm.queries import PIECE_COLUMNS, SEQUENCE_TOKENS, chunk_for_packing
from quotemill.session import build_session
from quotemill.sources.scratch import materialized


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or clearly match no labelled language.

    Without language labels there is no training data, so all texts containing a letter are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(docs.text.rlike(r"\p{L}"))
    return filter_by_language_confidence(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate texts, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position, as input for `packing.assemble_sequences`."""
    return packing.pack(chunk_for_packing(docs), SEQUENCE_TOKENS).select(
        *PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`."""
    return _run_stages(STAGES, spark, sf_dir)


@materialized
def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize each stage as Parquet, then delete the previous stage's intermediate table."""
    *upstream_stages, (_, last_stage) = stages
    docs = (
        _run_stages(upstream_stages, spark, sf_dir)
        if upstream_stages
        else read_table(spark, sf_dir, "documents")
    )
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline on a data directory and write the packed chunks to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
