"""Exact deduplication using most-significant-digit (MSD) radix partitioning of text bytes.

Texts are first grouped by length. Each pass splits every group by its next chunk of bytes (the
radix digit), and a text is resolved once it is unique or fully consumed. Bytes are compared
directly, so there is no risk of hash collisions. The chunk size grows with each pass: most texts
resolve after a few bytes, and long duplicates still need few passes. Groups are counted before the
shuffle, and large groups are salted across tasks to avoid skew.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import Corpus, key_of_largest_id
from quotemill.operators.skew import salted_join
from quotemill.sources.scratch import materialize, materialized

_INITIAL_CHUNK_BYTES = 128
_CHUNK_GROWTH_FACTOR = 32
_MAX_CHUNK_BYTES = 4 << 20


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    first_digit: int = _INITIAL_CHUNK_BYTES,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, choosing the largest id among byte-identical texts.

    All rows are returned. Null text is treated as an empty string, and null ids rank lowest. If
    duplicates tie for the largest id, exactly one is marked as kept. `first_digit` is the number of
    bytes compared in the first pass; it does not affect the result.
    """
    if first_digit < 1:
        raise ValueError("first_digit must be at least one byte")
    corpus = Corpus.of(docs, id_col, text_col)
    return corpus.annotate(_group_identical_texts(corpus.texts, first_digit))


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as kept, with their original columns."""
    corpus = Corpus.of(docs, id_col, text_col)
    return corpus.without(
        _group_identical_texts(corpus.texts, _INITIAL_CHUNK_BYTES).filter("NOT kept")
    )


@materialized
def _group_identical_texts(texts: DataFrame, width: int) -> DataFrame:
    text_bytes = F.col("text").cast("binary")
    pending_df = texts.select(
        "key", "id", F.length(text_bytes).alias("group"), text_bytes.alias("rest")
    )
    resolved_dfs = []
    while not resolved_dfs or not pending_df.isEmpty():
        split_df = materialize(_split_groups(pending_df, width))
        resolved_dfs.append(split_df.filter("NOT undecided"))
        pending_df = split_df.filter("undecided").select("key", "id", "group", "rest")
        width = min(width * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_BYTES)
    return reduce(DataFrame.union, resolved_dfs).select(
        "key", "keep_id", "group_size", (F.col("key") == F.col("group")).alias("kept")
    )


def _split_groups(pending_df: DataFrame, width: int) -> DataFrame:
    """Split groups by the next `width` bytes. Each subgroup takes the key of its largest-id row."""
    chunked_df = pending_df.withColumn("digit", F.substring("rest", 1, width))
    groups_df = materialize(
        chunked_df.groupBy("group", "digit").agg(
            key_of_largest_id().alias("leader"),
            F.max("id").alias("keep_id"),
            F.count("*").alias("count"),
        )
    )
    is_pending = (F.col("count") > 1) & (F.length("rest") > width)
    return salted_join(
        chunked_df, groups_df, ["group", "digit"], ["key"], loads=groups_df
    ).select(
        "key",
        "id",
        "keep_id",
        F.col("leader").alias("group"),
        F.col("count").alias("group_size"),
        is_pending.alias("undecided"),
        F.when(is_pending, F.substr("rest", F.lit(width + 1))).alias("rest"),
    )
