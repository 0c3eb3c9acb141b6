"""Column expressions for inspecting and parsing raw JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quotemill.functions import ColumnOrName, once

# Reader options that disable the non-standard JSON extensions Spark accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_BRACE_IN_STRING = r'"(\{|\\u007[bB])'


def classify_json(text: ColumnOrName) -> Column:
    """Classify JSON as `blank`, `malformed`, or a top-level `array`, `object` or `scalar`."""
    first_char = F.regexp_extract(text, r"[^ \t\r\n]", 0)
    return (
        F.when(first_char == "", "blank")
        .when(~_is_single_json_value(text), "malformed")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("scalar")
    )


def parse_json_records(text: Column, schema: StructType) -> Column:
    """Parse a top-level object, or the objects in a top-level array, into an array of `schema`.

    Blank input returns an empty array. Scalars and anything but a single JSON value return null.
    """

    def parse_records(json_kind: Column) -> Column:
        json_array = F.when(json_kind == "array", text).otherwise(
            F.concat(F.lit("["), text, F.lit("]"))
        )
        # Parsing the whole array is faster, but returns null if any element is not an object.
        bulk_parsed = F.from_json(json_array, ArrayType(schema), STRICT_JSON)
        records = F.array_compact(
            F.coalesce(bulk_parsed, _parse_array_elements(json_array, schema))
        )
        return F.when(json_kind.isin("array", "object", "blank"), records)

    return once(classify_json(text), parse_records)


def _parse_array_elements(json_array: Column, schema: StructType) -> Column:
    """Parse each array element as a record, or as null if it is not an object.

    Spark strips the quotes from string elements, so a string starting with a brace looks like an
    object. A copy of the array with those braces masked distinguishes the two.
    """
    masked = F.regexp_replace(json_array, _BRACE_IN_STRING, '"_')
    return F.zip_with(
        F.from_json(json_array, "array<string>"),
        F.from_json(masked, "array<string>"),
        lambda element, mask: F.when(
            mask.startswith("{"), F.from_json(element, schema, STRICT_JSON)
        ),
    )


def _is_single_json_value(text: ColumnOrName) -> Column:
    """Check whether a string is exactly one JSON value.

    Spark's parsers ignore trailing content, so the input is embedded in a wrapper as both an object
    member and an array element. Only a single value is valid in both positions. The parser skips
    both and reaches the final sentinel only if they are well formed. The sentinel is the input's
    hash, which the input itself cannot contain.
    """
    digest = F.md5(text)
    wrapped = F.format_string(
        '{"member": %1$s, "list": [%1$s], "end": "%2$s"}', text, digest
    )
    return F.equal_null(F.from_json(wrapped, "end string", STRICT_JSON)["end"], digest)


def json_type(value: ColumnOrName) -> Column:
    """Return a variant's JSON type. Numbers are `whole` or `fraction` by value, not notation."""

    def from_spark_type(spark_type: Column) -> Column:
        has_remainder = (
            F.nanvl(F.try_variant_get(value, "$", "double") % 1, F.lit(0.0)) != 0
        )
        return (
            F.when(spark_type == "VOID", "null")
            .when(spark_type.isin("BOOLEAN", "STRING"), F.lower(spark_type))
            .when(spark_type.startswith("ARRAY"), "array")
            .when(spark_type.startswith("OBJECT"), "object")
            .when(
                spark_type.startswith("DECIMAL") & ~spark_type.endswith(",0)"),
                "fraction",
            )
            .when((spark_type == "DOUBLE") & has_remainder, "fraction")
            .otherwise("whole")
        )

    return once(F.schema_of_variant(value), from_spark_type)
