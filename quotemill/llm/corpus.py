"""Shared interface for operating on document tables with arbitrary extra columns.

Ids are integers and may be null or duplicated. Null text is treated as an empty string. Operators
that add columns overwrite existing columns with the same name and preserve all others.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.sources.scratch import materialize

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with empty strings."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a narrow per-document DataFrame as the build side of a shuffle hash join.

    Each task builds a hash table from its partition, which avoids sorting the wide document rows.
    This side grows with the corpus, so it is never broadcast, even if its compressed size is small.
    """
    return df.hint("shuffle_hash")


def key_of_largest_id() -> Column:
    """Return the `key` of the row with the largest `id` in each group. Null ids rank lowest."""
    return F.max_by("key", F.coalesce("id", F.lit(SMALLEST_ID)))


@dataclass(frozen=True)
class Corpus:
    """A document table with a unique key per row.

    `texts` has the columns `key`, `id` and `text`. The id is the key if all ids are non-null and
    unique. Otherwise surrogate keys are generated and materialized to stay stable across retries.
    """

    texts: DataFrame
    _keyed: DataFrame
    _key: str

    @classmethod
    def of(cls, docs: DataFrame, id_col: str, text_col: str) -> "Corpus":
        """Build a corpus by assigning a unique key to each row of `docs`."""
        key_col = unique_column_name(docs, "key")
        doc_id = F.col(id_col).cast("long")
        if (
            docs.groupBy(doc_id.alias("id"))
            .count()
            .filter("count > 1 OR id IS NULL")
            .isEmpty()
        ):
            keyed_df = docs.withColumn(key_col, doc_id)
        else:
            keyed_df = materialize(
                docs.withColumn(key_col, F.monotonically_increasing_id())
            )
        texts = keyed_df.select(key_col, doc_id, text_or_empty(text_col)).toDF(
            "key", "id", "text"
        )
        return cls(texts, keyed_df, key_col)

    def annotate(self, results_df: DataFrame) -> DataFrame:
        """Left join the documents to `results_df`, which must have at most one row per `key`."""
        results_df = results_df.withColumnRenamed("key", self._key)
        result_cols = [name for name in results_df.columns if name != self._key]
        return (
            self._keyed.drop(*result_cols)
            .join(hint_shuffle_hash(results_df), self._key, "left")
            .drop(self._key)
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Anti join the documents to `excluded_df` on `key`, preserving their columns."""
        keys_df = excluded_df.select(F.col("key").alias(self._key))
        return self._keyed.join(hint_shuffle_hash(keys_df), self._key, "anti").drop(
            self._key
        )
