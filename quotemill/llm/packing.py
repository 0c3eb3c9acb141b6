"""Pack documents into training sequences with little padding.

Implements shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). Only the histogram of chunk lengths is packed, so the size of the
packing plan depends on the capacity rather than on the corpus. Each chunk is then assigned a slot
by its rank among chunks of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import to_binary_array, map_slices, expand_ranges
from quotemill.llm.corpus import Corpus
from quotemill.llm.tokens import TOKEN_DTYPE, Encoder
from quotemill.session import shuffle_partitions
from quotemill.sources.scratch import materialize


class Pattern(NamedTuple):
    """A layout of (length, copies) `parts` shared by `packs` sequences numbered from `first`."""

    used: int
    first: int
    packs: int
    parts: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, copies: int = 1) -> "Pattern":
        """Return a new pattern with `copies` more chunks of the given length per sequence."""
        parts = dict(self.parts)
        parts[length] = parts.get(length, 0) + copies
        return self._replace(
            used=self.used + length * copies, parts=tuple(parts.items())
        )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of up to `capacity` tokens.

    Each chunk has its document's `doc_key`, `doc_id` and `doc_tokens`, plus its own `start` offset,
    `length` and `ids`. The key distinguishes rows with null or duplicate ids, so all of them are
    packed. A null or empty text yields only `end_id`. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least one token")
    encoder = Encoder.load(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = encoder.encode(batch["text"])
        token_counts = np.diff(offsets)
        chunk_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        start = expand_ranges(0, chunk_counts) * capacity
        chunk_offsets = np.append(offsets[doc_idx] + start, len(ids))
        doc_cols = batch.select(["key", "id"]).take(doc_idx).columns
        return [
            *doc_cols,
            token_counts[doc_idx],
            start,
            np.diff(chunk_offsets),
            to_binary_array(ids, chunk_offsets),
        ]

    texts = Corpus.of(docs, id_col, text_col).texts.withColumn(
        "text", F.make_valid_utf8("text")
    )
    schema = "doc_key long, doc_id long, doc_tokens long, start long, length long, ids binary"
    return map_slices(texts, chunk_batch, schema)


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in it; both start at 0 and leave no gaps.

    Only `doc_key`, `start` and `length` are read; other columns pass through. Chunks of equal length
    fill slots in an order determined by `doc_key`, `start` and the number of shuffle partitions.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), compression="zstd")
    histogram = dict(chunks.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, capacity))
    )

    rank = F.col("rank") - F.col("first_rank")
    length = F.col("length")
    candidates = _rank_within_length(chunks).join(F.broadcast(slots), "length")
    return candidates.filter(
        (rank >= 0) & (rank < F.col("packs") * F.col("copies"))
    ).select(
        "piece.*",
        (F.col("first") + F.call_function("div", rank, F.col("copies"))).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + rank % F.col("copies") * length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with its `ids` padded to `capacity` and its chunk `lengths`."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padding = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    sequences = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.rpad(concatenated_ids, capacity * TOKEN_DTYPE.itemsize, padding).alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths, longest first, to the shortest packs, creating new packs only if none fits.

    Each length adds at most two patterns.
    """
    patterns: list[Pattern] = []
    next_sequence_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(count, shortest.packs)
            heapq.heappush(patterns, shortest._replace(packs=n_assigned).adding(length))
            if n_remaining := shortest.packs - n_assigned:
                remainder = shortest._replace(
                    first=shortest.first + n_assigned, packs=n_remaining
                )
                heapq.heappush(patterns, remainder)
            count -= n_assigned
        while count:
            copies = min(count, capacity // length)
            n_packs, count = divmod(count, copies)
            heapq.heappush(
                patterns, Pattern(0, next_sequence_id, n_packs).adding(length, copies)
            )
            next_sequence_id += n_packs
    return patterns


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table mapping each pattern part to the range of chunk ranks that fill it."""
    rows, next_rank = [], Counter()
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.parts:
            rows.append(
                (
                    length,
                    next_rank[length],
                    pattern.first,
                    pattern.packs,
                    copies,
                    offset,
                )
            )
            next_rank[length] += pattern.packs * copies
            offset += length * copies
    columns = ["length", "first_rank", "first", "packs", "copies", "first_offset"]
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank chunks within each length, salting the window so common lengths are ranked in parallel."""
    salt = F.pmod(
        F.xxhash64("doc_key", "start"), shuffle_partitions(chunks.sparkSession)
    )
    salted = chunks.select("length", salt.alias("cell"), F.struct("*").alias("piece"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("cell")
    ) - F.col("count")
    offsets = salted.groupBy("length", "cell").count().withColumn("ahead", rank_offset)
    salted_window = Window.partitionBy("length", "cell").orderBy(
        "piece.doc_key", "piece.start"
    )
    rank = F.col("ahead") + F.row_number().over(salted_window) - 1
    return salted.join(offsets, ["length", "cell"]).select(
        "length", "piece", rank.alias("rank")
    )
