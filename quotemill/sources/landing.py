"""Access to the landing folder, which holds one JSON document per fetch, named by fetch time.

Records are parsed with an explicit schema and include their file name as `source_file`. Reads never
fail on a file's name or content: type mismatches become null, non-object array elements are
skipped, and a malformed file yields one all-null record, which validation counts and rejects.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.json_text import parse_json_records
from quotemill.operators.tasks import whole_file
from quotemill.schema import PROVIDER_RECORD
from quotemill.sources import files

COMPLETED_FILE_SUFFIX = ".json"

# By default, a file stream silently skips files more than a week older than the latest file.
NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_HIDDEN_PREFIXES = ("_", ".")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_landed(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    """Read records from one file, or from every file in a folder regardless of extension.

    With `json_lines`, each line is a separate document, and large files are split across tasks.
    """
    if json_lines:
        return _parse_records(spark.read.text(path), "value")
    return _parse_records(spark.read.load(path, "binaryFile", _BINARY_FILE_SCHEMA))


def list_completed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the names of fully written files, including empty ones, in a `source_file` column."""
    name = F.col("name")
    is_complete = name.endswith(COMPLETED_FILE_SUFFIX) & ~name.substr(1, 1).isin(
        *_HIDDEN_PREFIXES
    )
    return files.list_names_df(spark, folder).filter(is_complete).toDF("source_file")


def find_latest_file(spark: SparkSession, folder: str) -> str:
    """Return the name of the latest completed file, in lexicographic order."""
    (name,) = list_completed_files(spark, folder).select(F.max("source_file")).first()
    if name is None:
        raise FileNotFoundError(f"no {COMPLETED_FILE_SUFFIX} file in {folder}")
    return name


def read_latest_file(
    spark: SparkSession, folder: str, json_lines: bool = False
) -> DataFrame:
    """Read records from the latest completed file without opening any other file."""
    escaped_name = re.sub(r"([\[\]{}*?\\])", r"\\\1", find_latest_file(spark, folder))
    return read_landed(spark, f"{folder}/{escaped_name}", json_lines)


def stream_landed(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream records from completed files, passing `options` (e.g. batch limits) to the reader."""
    options = {
        "pathGlobFilter": f"*{COMPLETED_FILE_SUFFIX}",
        **NO_AGE_LIMIT_OPTIONS,
        **options,
    }
    return _parse_records(
        spark.readStream.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, **options)
    )


def _parse_records(documents_df: DataFrame, column: str = "content") -> DataFrame:
    # Spark reports URI-encoded file names. Escape "+" so it is not decoded as a space.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    records = parse_json_records(F.col(column).cast("string"), PROVIDER_RECORD)
    fallback = F.array(F.lit(None).cast(PROVIDER_RECORD))
    return documents_df.select(
        F.inline(F.coalesce(records, fallback)), name.alias("source_file")
    )


def unpack_archive(archive_df: DataFrame, folder: str) -> None:
    """Restore a landing folder from a DataFrame with `file_name` and `body` columns.

    Files are written on the executors. Each write is atomic, so failed tasks are safe to retry.
    """
    target_uri = files.to_absolute_uri(archive_df.sparkSession, folder)

    def write_files(batches):
        for batch in batches:
            for name, body in zip(batch["file_name"].to_pylist(), batch["body"]):
                if not name or "/" in name or name.startswith(_HIDDEN_PREFIXES):
                    raise ValueError(f"{name!r} cannot be the name of a landed file")
                with whole_file(target_uri, name) as stream:
                    stream.write(body.as_buffer())
        return iter(())

    files.make_folder(archive_df.sparkSession, folder)
    write_df = archive_df.select("file_name", "body").mapInArrow(
        write_files, "file_name string"
    )
    write_df.write.format("noop").mode("append").save()
