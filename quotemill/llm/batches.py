"""Process text with NumPy inside Spark tasks, in slices of a few megabytes.

Each slice is represented as a flat array plus `offsets`: item `i` spans `offsets[i]` to
`offsets[i + 1]`. Texts are never split, so memory usage scales with the slice size or the longest
text, whichever is larger.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> list[slice]:
    """Split items into contiguous slices of at most `max_size`, excluding each one's first item."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_size)) + 1
    )
    return [
        slice(a, b)
        for a, b in pairwise([0, *split_points.tolist(), len(sizes)])
        if a < b
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches by the byte size of a non-null string or binary column."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch[column]).to_numpy()):
            yield batch[row_slice]


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply `func` to each slice of rows and return its output columns as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches):
        for batch in split_batches(batches, column):
            yield _to_record_batch(func(batch), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def apply_text_udf(
    func: Callable[..., Sequence], schema: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply `func` to slices of the input columns in an Arrow UDF, returning one struct per row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(columns[0]).to_numpy())
        results = (
            _to_record_batch(
                func(*(column[row_slice] for column in columns)), arrow_schema
            )
            for row_slice in slices
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Mark as nondeterministic so Spark doesn't evaluate the UDF twice when filtering on its result.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(text, *extra_cols)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=schema.names).cast(schema)


def flatten(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null string or binary values into one `dtype` array and its offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    flat = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets. Inverse of `flatten`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_lists(list_indices: np.ndarray, num_lists: int, **fields) -> pa.ListArray:
    """Group entries into `num_lists` lists of structs. `list_indices` must be sorted ascending."""
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(num_lists + 1)), entries
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous items to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def find_key_matches(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all matching key pairs as indices into `probe_keys` and `sorted_keys`."""
    first_match = np.searchsorted(sorted_keys, probe_keys)
    match_counts = np.searchsorted(sorted_keys, probe_keys, "right") - first_match
    return np.repeat(np.arange(len(probe_keys)), match_counts), expand_ranges(
        first_match, match_counts
    )
