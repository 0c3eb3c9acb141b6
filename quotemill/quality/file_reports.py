"""Reports on the raw text of landed files, exposing issues that reading with a schema would hide.

Both reports take a DataFrame with `file_name` and `body` columns. Bodies are parsed map-side, so
only small summaries are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.json_text import classify_json, json_type
from quotemill.operators.skew import with_group_min
from quotemill.schema import PROVIDER_RECORD
from quotemill.sources.scratch import materialize


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's size, JSON shape, record count and the first file it duplicates."""
    shape = F.col("shape")
    record_count = (
        F.when(shape == "array", F.json_array_length("body"))
        .when(shape == "object", 1)
        .otherwise(0)
    )
    file_stats = files.withColumn("shape", classify_json("body")).select(
        "file_name",
        F.octet_length("body").cast("bigint").alias("byte_count"),
        "shape",
        record_count.cast("bigint").alias("record_count"),
        F.sha2("body", 256).alias("digest"),
    )
    report = with_group_min(
        materialize(file_stats), ["digest"], "file_name", "copy_of", "file_name"
    )
    return report.withColumn("copy_of", F.nullif("copy_of", "file_name")).drop("digest")


def detect_schema_drift(
    files: DataFrame, declared_fields: Sequence[str] = tuple(PROVIDER_RECORD.names)
) -> DataFrame:
    """Count each top-level field by JSON type, reporting missing declared fields as `absent`."""
    shape = F.col("shape")
    elements = F.when(shape == "array", F.from_json("body", "array<variant>")).when(
        shape == "object", F.array(F.try_parse_json("body"))
    )
    fields = F.try_variant_get("element", "$", "map<string, variant>")
    field_types = F.transform_values(fields, lambda _, value: json_type(value))
    # A file has very few distinct record schemas, so aggregate by schema before exploding fields.
    schema_counts = (
        files.withColumn("shape", classify_json("body"))
        .select("file_name", F.explode(elements).alias("element"))
        .groupBy("file_name", F.map_entries(field_types).alias("layout"))
        .agg(F.count("*").alias("records"))
    )
    missing_fields = F.transform(
        F.array_except(F.lit(list(declared_fields)), "layout.key"),
        lambda name: F.struct(name.alias("key"), F.lit("absent").alias("value")),
    )
    counts_per_file = (
        schema_counts.select(
            "file_name", "records", F.inline(F.concat("layout", missing_fields))
        )
        .groupBy(
            F.col("key").alias("field_name"),
            F.col("value").alias("json_type"),
            "file_name",
        )
        .agg(F.sum("records").alias("records"))
    )
    is_declared = F.col("field_name").isin(list(declared_fields)).alias("declared")
    return counts_per_file.groupBy("field_name", "json_type", is_declared).agg(
        F.sum("records").alias("record_count"),
        F.count("*").alias("file_count"),
        F.min("file_name").alias("first_file"),
    )
