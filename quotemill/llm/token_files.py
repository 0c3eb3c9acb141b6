"""Read and write a corpus's token ids as Huffman-coded files that support random access.

All files in a folder share one code, built from corpus-wide token frequencies. Each file has the
following layout, with all numbers little-endian:

    bits          the concatenated token ids of its documents, in blocks of a fixed token count
    checkpoints   int64 starting bit offset per block, plus a final end offset
    doc ids       int64 per document
    token counts  int64 per document
    null flags    one byte per document, 1 if its id is null
    code lengths  one byte per token id in the vocabulary
    trailer       block count, document count, vocabulary size, tokens per block, and `QMHUFF01`

The folder's `index` Parquet table maps each `file` to its `start`, the global token offset.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten,
    map_slices,
    find_run_starts,
    slice_by_size,
    split_batches,
)
from quotemill.llm.corpus import Corpus
from quotemill.llm.huffman import HuffmanCode, code_lengths
from quotemill.llm.tokens import TOKEN_DTYPE, Encoder
from quotemill.operators.tasks import (
    resolve_filesystem,
    register_pickle_by_value,
    whole_file,
)
from quotemill.session import shuffle_partitions
from quotemill.sources import files, scratch

register_pickle_by_value(__name__)

_MAGIC = b"QMHUFF01"
_TRAILER = "<4q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_TOKENS_PER_READ = 2 << 20


@scratch.scope()
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_bits: int = 18,
    block_tokens: int = 512,
) -> None:
    """Tokenize all documents, append `end_id` to each, and write them to a new folder in id order.

    Every row is written. Null ids sort first, and duplicate ids are ordered by text hash. A null or
    empty text yields only `end_id`. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    output_dir = files.make_new_folder(spark, folder)
    encoder = Encoder.load(spark, tokenizer_path, end_id)
    tokens = _tokenize_in_order(Corpus.of(docs, id_col, text_col).texts, encoder)
    lengths = code_lengths(_count_tokens(tokens), max_bits)

    def write_partition(rows):
        code = HuffmanCode(lengths)
        for run_start, run in groupby(_iter_contiguous_batches(rows), itemgetter(0)):
            file_name = f"{run_start:016x}.tokens"
            with whole_file(output_dir, file_name) as stream:
                n_tokens = _write_file(
                    stream, map(itemgetter(1), run), code, block_tokens
                )
            yield pa.record_batch({"file": [file_name], "n_tokens": [n_tokens]})

    # The unpartitioned window has only one row per file, and file names sort in document order.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    index = tokens.mapInArrow(write_partition, "file string, n_tokens long")
    index.withColumn("start", start).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    folder_uri = files.to_absolute_uri(spark, folder)

    def read_partition(index_batches):
        file_system, path = resolve_filesystem(folder_uri)
        for entry in (entry for batch in index_batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{entry['file']}") as stream:
                yield from TokenFile(stream).documents(entry["start"])

    index = spark.read.schema("file string, start long").parquet(f"{folder}/index")
    return index.repartition(shuffle_partitions(spark)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """A random-access token file reader that reads only the blocks covering a requested range."""

    def __init__(self, stream: pa.NativeFile):
        footer_end = stream.size() - _TRAILER_BYTES
        trailer = stream.read_at(_TRAILER_BYTES, max(footer_end, 0))
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a token file, or one that is cut short")
        n_blocks, n_docs, vocab_size, self._block_tokens, _ = struct.unpack(
            _TRAILER, trailer
        )
        section_ends = np.cumsum(
            [8 * (n_blocks + 1), 8 * n_docs, 8 * n_docs, n_docs, vocab_size]
        )
        footer = np.frombuffer(
            stream.read_at(section_ends[-1], footer_end - section_ends[-1]), np.uint8
        )
        checkpoints, doc_ids, token_counts, null_flags, lengths = np.split(
            footer, section_ends[:-1]
        )
        self._stream = stream
        self._code = HuffmanCode(lengths)
        self._checkpoints = checkpoints.view("<i8")
        self.doc_ids = pa.array(doc_ids.view("<i8"), mask=null_flags.view(bool))
        self.bounds = sizes_to_offsets(token_counts.view("<i8"))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids at positions [start, stop) in this file."""
        first_block, block_offset = divmod(start, self._block_tokens)
        bit_offsets = self._checkpoints[
            first_block : -(-stop // self._block_tokens) + 1
        ]
        byte_offset = bit_offsets[0] // 8
        data = self._stream.read_at(-(-bit_offsets[-1] // 8) - byte_offset, byte_offset)
        blocks = self._code.decode(
            data, bit_offsets[:-1] - 8 * byte_offset, self._block_tokens
        )
        return blocks.ravel()[block_offset:][: stop - start]

    def documents(self, global_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield this file's `read_token_files` rows in batches of a few million tokens."""
        for doc_slice in slice_by_size(np.diff(self.bounds), _TOKENS_PER_READ):
            offsets = self.bounds[doc_slice.start : doc_slice.stop + 1]
            ids = to_binary_array(
                self.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[doc_slice],
                    "start": global_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids.cast(pa.binary()),
                }
            )


def _tokenize_in_order(texts: DataFrame, encoder: Encoder) -> DataFrame:
    """Sort, tokenize and materialize documents, with a consecutive `position` within each partition."""

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["position"],
            batch["id"],
            to_binary_array(*encoder.encode(batch["text"])),
        ]

    sorted_texts = texts.orderBy("id", F.xxhash64("text"), "key").select(
        F.monotonically_increasing_id().alias("position"),
        "id",
        F.make_valid_utf8("text").alias("text"),
    )
    tokens = map_slices(
        sorted_texts, tokenize_batch, "position long, id long, ids binary"
    )
    return scratch.materialize(tokens, compression="zstd")


def _count_tokens(tokens: DataFrame) -> np.ndarray:
    """Return corpus-wide token frequencies as an array indexed by token id."""

    def count_batch(batch: pa.RecordBatch) -> list:
        counts = np.bincount(flatten(batch["ids"], TOKEN_DTYPE)[0])
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_slices(
        tokens.select("ids"), count_batch, "token long, count long", "ids"
    )
    totals = partial_counts.groupBy("token").sum("count").toArrow()
    ids, sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = sums
    return counts


def _iter_contiguous_batches(
    rows: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield small batches, each keyed by the first position of its contiguous run."""
    run_start = next_position = None
    for batch in split_batches(rows, "ids"):
        positions = batch["position"].to_numpy()
        starts = find_run_starts(positions - np.arange(len(batch)))
        for start, stop in pairwise([*starts, len(batch)]):
            if positions[start] != next_position:
                run_start = int(positions[start])
            next_position = positions[stop - 1] + 1
            yield run_start, batch[start:stop]


def _write_file(
    stream: pa.NativeFile,
    rows: Iterable[pa.RecordBatch],
    code: HuffmanCode,
    block_tokens: int,
) -> int:
    """Stream documents to a token file and return the number of tokens written."""
    checkpoints = []
    doc_ids = []
    token_counts = []
    pending = np.empty(0, TOKEN_DTYPE)

    def write_blocks(ids: np.ndarray) -> None:
        if len(ids):
            data, bit_offsets = code.encode(ids)
            checkpoints.append(8 * stream.tell() + bit_offsets[::block_tokens])
            stream.write(data)

    for batch in rows:
        ids, offsets = flatten(batch["ids"], TOKEN_DTYPE)
        # Copy the column, since a view would keep the whole batch in memory.
        doc_ids.append(pa.concat_arrays([batch["id"]]))
        token_counts.append(np.diff(offsets))
        pending = np.concatenate([pending, ids])
        full_blocks, pending = np.split(
            pending, [len(pending) // block_tokens * block_tokens]
        )
        write_blocks(full_blocks)
    write_blocks(pending)

    block_offsets = np.concatenate([*checkpoints, [8 * stream.tell()]])
    ids, doc_lengths = pa.concat_arrays(doc_ids), np.concatenate(token_counts)
    for section in (block_offsets, ids.fill_null(0).to_numpy(), doc_lengths):
        stream.write(section.astype("<i8").tobytes())
    stream.write(
        ids.is_null().to_numpy(zero_copy_only=False).tobytes() + code.lengths.tobytes()
    )
    trailer = (
        len(block_offsets) - 1,
        len(ids),
        len(code.lengths),
        block_tokens,
        _MAGIC,
    )
    stream.write(struct.pack(_TRAILER, *trailer))
    return int(doc_lengths.sum())
