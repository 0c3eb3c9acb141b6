"""Locality-sensitive hashing (LSH) to find highly correlated series without comparing all pairs.

After centring and normalization, the correlation of two series equals their cosine similarity, and
a random hyperplane separates them with probability proportional to the angle between them
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Series on the same
side of every hyperplane in a band share a bucket. Buckets are verified tile by tile with a matrix
product, and only pairs that meet the threshold are emitted as rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.series import is_non_constant
from quotemill.operators.tasks import as_lists, as_matrix
from quotemill.sources.scratch import materialize

# Target number of uncorrelated series per bucket. Determines the number of hyperplanes per band.
_BUCKET_SIZE = 64


def find_correlated_pairs(
    df: DataFrame,
    key_col: str,
    series_col: str,
    threshold: float,
    *,
    miss_rate: float = 1e-4,
    tile_size: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Find pairs `<key_col>_a < <key_col>_b` with a Pearson `correlation` of at least `threshold`.

    Keys must be unique strings, and series must be finite and of equal length. Constant series are
    excluded. Correlations are exact, with no false positives. The false negative rate is
    `miss_rate` at the threshold and lower above it. Each task holds at most about two tiles.
    """
    vectors = materialize(df.select(key_col, series_col).toDF("key", "series")).filter(
        is_non_constant("series")
    )
    num_series, series_length = vectors.agg(
        F.count("*"), F.max(F.array_size("series"))
    ).first()
    num_bits, num_bands = _choose_lsh_params(num_series, threshold, miss_rate)
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (series_length or 1, num_bands, num_bits)
    )

    hashed = materialize(_with_signatures(vectors, hyperplanes))
    bucketed = hashed.select("*", F.posexplode("signatures").alias("band", "bucket"))
    oversized_buckets = (
        bucketed.groupBy("band", "bucket")
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    # Split oversized buckets into tiles so that each tile pair can be processed independently.
    num_tiles = F.coalesce("tiles", F.lit(1))
    tiled = (
        bucketed.join(materialize(oversized_buckets), ["band", "bucket"], "left")
        .withColumn("tile", F.pmod(F.xxhash64("key"), num_tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .drop("tiles", "partner")
    )
    return _verify_candidates(tiled, threshold).toDF(
        f"{key_col}_a", f"{key_col}_b", "correlation"
    )


def _choose_lsh_params(
    num_series: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the bits per band for the target bucket size and the band count for `miss_rate`."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    num_bits = max(1, (num_series // _BUCKET_SIZE).bit_length())
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return num_bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _with_signatures(vectors: DataFrame, hyperplanes: np.ndarray) -> DataFrame:
    """Convert each series to a centred `unit` vector and compute its bucket ID in each band."""
    series_length, num_bands, num_bits = hyperplanes.shape

    def hash_batches(batches):
        for batch in batches:
            values = as_matrix(batch["series"])
            normalized = values - values.mean(axis=1, keepdims=True)
            normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
            sign_bits = (
                normalized @ hyperplanes.reshape(series_length, -1) > 0
            ).reshape(-1, num_bands, num_bits)
            buckets = sign_bits @ (1 << np.arange(num_bits, dtype=np.int64))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "unit": as_lists(normalized),
                    "signatures": as_lists(buckets),
                }
            )

    return vectors.mapInArrow(
        hash_batches, "key string, unit array<double>, signatures array<bigint>"
    )


def _verify_candidates(tiled: DataFrame, threshold: float) -> DataFrame:
    """Verify candidates in each tile pair, emitting a match only from its first colliding band."""

    def compare_tiles(group_key, table):
        band, _, left_tile, right_tile = (part.as_py() for part in group_key)
        normalized = as_matrix(table["unit"])
        tile_ids = table["tile"].to_numpy()
        left = np.flatnonzero(tile_ids == left_tile)
        right = np.flatnonzero(tile_ids == right_tile)
        cosines = normalized[left] @ normalized[right].T
        is_match = cosines >= threshold
        i, j = np.nonzero(np.triu(is_match, 1) if left_tile == right_tile else is_match)
        for prev_buckets in as_matrix(table["signatures"]).T[:band]:
            no_collision = prev_buckets[left[i]] != prev_buckets[right[j]]
            i, j = i[no_collision], j[no_collision]
        keys = table["key"]
        return pa.table(
            {"a": keys.take(left[i]), "b": keys.take(right[j]), "cosine": cosines[i, j]}
        )

    matches = tiled.groupBy("band", "bucket", "low", "high").applyInArrow(
        compare_tiles, "a string, b string, cosine double"
    )
    return matches.select(
        F.least("a", "b"), F.greatest("a", "b"), F.least("cosine", F.lit(1.0))
    )
