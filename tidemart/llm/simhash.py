"""Near-duplicate document detection using SimHash and bit-sliced fingerprint comparison.

Fingerprints are deduplicated, then bucketed by subsets of their bits, chosen so that any two fingerprints within
the Hamming distance threshold share at least one bucket (Manku et al., "Detecting Near-Duplicates for Web
Crawling", 2007). Within a bucket, each fingerprint is compared with 64 others at a time. No matching pair is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemart.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    concat_ranges,
    select_text_bytes,
    rebatch_by_group,
)
from tidemart.llm.groups import (
    TILE_PAIR_KEYS,
    local_connected_components,
    salted_lookup,
    tile_buckets,
)
from tidemart.operators.graphs import connected_components
from tidemart.operators.joins import join_dimension
from tidemart.session import materialize_as_parquet

BITS = 64
HASH_SEED = 42
TILE_ROWS = 2048
PLANES_PER_TEST = 8
BLOCKS_PER_LOT = 4096

_NUM_LANES = 64
_ALL_LANES_MASK = np.uint64(2**_NUM_LANES - 1)
_LOWER_LANE_MASKS = np.array([2**lane - 1 for lane in range(_NUM_LANES + 1)], np.uint64)
_BUCKET_KEYS = ("mask", "masked")


def simhash_clusters(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each row of `docs`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and `component_id` is the
    smallest id in the connected component. Null or blank text has fingerprint 0 and is clustered like any other.
    Texts are never truncated. Duplicate rows each get the same result.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must be at least 0 and less than {BITS // 2}.")
    hash_batches = partial(_compute_fingerprints, shingle_words)
    fingerprints = materialize_as_parquet(
        map_batches(
            select_text_bytes(docs), hash_batches, "doc_id long, fingerprint long"
        )
    )
    distinct = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    masks = F.lit(bucket_masks(distinct.count(), max_distance, tile_rows)).cast(
        "array<long>"
    )
    bucketed = distinct.withColumn("mask", F.explode(masks)).withColumn(
        "masked", F.expr("fingerprint & mask")
    )
    tile_pairs = tile_buckets(bucketed, _BUCKET_KEYS, "fingerprint", tile_rows)
    roots = connected_components(
        map_batches(
            tile_pairs, partial(_find_links, max_distance), "src long, dst long"
        )
    )

    components = join_dimension(distinct, roots, "node").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    return salted_lookup(fingerprints, components, ["fingerprint"], "doc_id")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of `text` as a signed integer: the bits set in more than half of its shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view("u1")).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        yield chunk["doc_id"], [
            fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
        ]


def bucket_masks(
    num_fingerprints: int, max_distance: int, bucket_size: int
) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` match under at least one.

    Bits are assigned round-robin to bands, of which at most `max_distance` can differ. Each mask combines all but that
    many bands. The band count is chosen so that `num_fingerprints` fingerprints average `bucket_size` rows per bucket.
    """
    bands_per_mask = 1
    while bands_per_mask < max_distance and num_fingerprints > bucket_size * 2 ** (
        BITS * bands_per_mask / (max_distance + bands_per_mask)
    ):
        bands_per_mask += 1
    num_bands = max_distance + bands_per_mask
    bands = [
        sum(1 << bit for bit in range(first_bit, BITS, num_bands))
        for first_bit in range(num_bands)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(bands, bands_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _find_links(max_distance: int, batches: Batches) -> Iterator[Columns]:
    for batch, bounds in rebatch_by_group(batches, [*_BUCKET_KEYS, *TILE_PAIR_KEYS]):
        sides = batch["side"].to_numpy()
        nodes = batch["node"].to_numpy()
        sizes = np.diff(bounds)
        group_ends = np.repeat(bounds[1:], sizes)
        right_tile_starts = group_ends - np.repeat(
            np.add.reduceat(sides > 0, bounds[:-1]), sizes
        )
        starts = np.select(
            [sides == 0, sides < 0],
            [np.arange(len(batch)) + 1, right_tile_starts],
            group_ends,
        )
        rows = roots = np.arange(len(batch))
        for left, right in find_similar_pairs(
            batch["fingerprint"].to_numpy(), starts, group_ends, max_distance
        ):
            roots = local_connected_components(
                nodes, np.append(rows, left), np.append(roots, right)
            )
        yield nodes[roots != rows], nodes[roots[roots != rows]]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: bit i of `planes[k, b]` is bit k of fingerprint 64 * b + i."""
    padded = np.pad(fingerprints.astype("<i8"), (0, -len(fingerprints) % _NUM_LANES))
    bits = np.unpackbits(padded.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def find_similar_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (i, j) with `starts[i] <= j < ends[i]` and Hamming distance <= `max_distance`.

    Each probe is compared with a block of 64 fingerprints, one per lane of a machine word. Bit-sliced counters track
    the differing bits in each lane, and are initialized to overflow as soon as the distance exceeds `max_distance`.
    """
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(
        starts < ends, (ends - 1) // _NUM_LANES - starts // _NUM_LANES + 1, 0
    )
    probes, blocks = np.repeat(
        np.arange(len(fingerprints)), block_counts
    ), concat_ranges(starts // _NUM_LANES, block_counts)
    before_start, before_end = (
        _LOWER_LANE_MASKS[np.clip(bound[probes] - blocks * _NUM_LANES, 0, _NUM_LANES)]
        for bound in (starts, ends)
    )
    rejected = before_start | ~before_end

    counter_bits = max(max_distance.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - max_distance
    counters = [
        np.full(len(probes), _ALL_LANES_MASK * (initial_count >> digit & 1))
        for digit in range(counter_bits)
    ]
    for bit in range(0, BITS, 2):
        probe_values = fingerprints[probes]
        diff_a, diff_b = (
            planes[k, blocks] ^ (-(probe_values >> k & 1)).view(np.uint64)
            for k in (bit, bit + 1)
        )
        # A carry-save adder sums two bit planes at once and propagates a single carry.
        partial_sum = counters[0] ^ diff_a
        carry = counters[0] & diff_a | partial_sum & diff_b
        counters[0] = partial_sum ^ diff_b
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        rejected |= carry
        if (bit + 2) % PLANES_PER_TEST == 0:
            active = np.flatnonzero(rejected != _ALL_LANES_MASK)
            probes, blocks, rejected, *counters = (
                state[active] for state in (probes, blocks, rejected, *counters)
            )

    for offset in range(0, len(probes), BLOCKS_PER_LOT):
        match_bits = (
            (~rejected[offset : offset + BLOCKS_PER_LOT]).astype("<u8").view("u1")
        )
        match_rows, lanes = np.nonzero(
            np.unpackbits(match_bits, bitorder="little").reshape(-1, _NUM_LANES)
        )
        yield probes[offset + match_rows], blocks[
            offset + match_rows
        ] * _NUM_LANES + lanes
