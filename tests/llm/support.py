"""Test helpers and small, fully synthetic corpora."""

import random
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key _key __KEY id _salt _fields _repeats _prediction count size group rest digit token "
    "kept score matches n_words length start offset host verdict page record_id"
).split()


def make_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


# Longer than the chunks that tasks process at a time.
LONG_TEXT = " ".join(f"{word}-{'long' * 10}" for word in make_text(0, 50_000).split())

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, make_text(4, 70)),
    (4, make_text(4, 70)),
    (4, make_text(5, 70)),
    (None, make_text(4, 70)),
    (None, make_text(6, 70)),
    (None, make_text(6, 70)),
    (-7, "Ünïcode 日本語 \x00 \U0001f600\u00a0end"),
    (2**62, make_text(5, 70)),
    (9, LONG_TEXT),
    (10, LONG_TEXT),
]


def table(
    spark, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
