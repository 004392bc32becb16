import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    ascii_lower,
    create_df,
    reference_components,
    random_text,
    drop_null_ids,
    split_words,
)
from tidemart.llm.queries import simhash_near_duplicates
from tidemart.llm.simhash import (
    bucket_masks,
    find_similar_pairs,
    fingerprint,
    simhash_clusters,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text or ""))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(docs, max_distance=4):
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in drop_null_ids(docs)
    ]
    edges = [
        (a, b)
        for (a, fp_a), (b, fp_b) in combinations(fingerprints, 2)
        if (fp_a ^ fp_b).bit_count() <= max_distance
    ]
    components = reference_components([doc_id for doc_id, _ in fingerprints], edges)
    return [(doc_id, f"{fp:016x}", components[doc_id]) for doc_id, fp in fingerprints]


def with_hex_fingerprint(clusters_df):
    return clusters_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def test_clusters_match_all_pairs_reference_on_sample(spark, sample_dir, sample_docs):
    assert_rows_equal(
        simhash_near_duplicates(spark, sample_dir), reference_clusters(sample_docs)
    )


def test_edge_case_documents(spark, odd_docs):
    expected = reference_clusters(odd_docs)
    assert {(0, "0" * 16, 0), (1, "0" * 16, 0), (2, "0" * 16, 0)} <= set(expected)
    assert_rows_equal(
        with_hex_fingerprint(simhash_clusters(create_df(spark, odd_docs))), expected
    )


def test_clusters_transitive_near_duplicates_across_tiles(spark, fragmented):
    words = random_text(7, 700).split()
    ids = random.Random(0).sample(range(1000), 150)
    docs = [
        (doc_id, " ".join(words[2 * step : 2 * step + 400]))
        for step, doc_id in enumerate(ids)
    ]
    expected = reference_clusters(docs, max_distance=3)
    assert 1 < len({component for *_, component in expected}) < 50
    assert_rows_equal(
        with_hex_fingerprint(
            simhash_clusters(create_df(spark, docs), max_distance=3, tile_rows=2)
        ),
        expected,
    )


def test_empty_input(spark):
    assert_rows_equal(simhash_clusters(create_df(spark, [])), [])


def test_fingerprint_bit_is_zero_on_tie():
    hash_a, hash_b = (
        xxhash.xxh64(shingle, seed=42).intdigest()
        for shingle in (b"a b c d", b"b c d e")
    )
    assert fingerprint(b"A b\tc\nd  e", 4) % 2**64 == hash_a & hash_b


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_hamming_distance_matches_popcount(monkeypatch, max_distance):
    monkeypatch.setattr("tidemart.llm.simhash.BLOCKS_PER_LOT", 50)
    rng = random.Random(max_distance)
    base_fp = rng.getrandbits(64)
    fingerprints = [
        base_fp ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(200)
    ]
    starts, ends = np.array(
        [sorted((rng.randint(0, 200), rng.randint(0, 200))) for _ in fingerprints]
    ).T
    batches = find_similar_pairs(
        np.array(fingerprints, np.uint64).view(np.int64), starts, ends, max_distance
    )
    actual = sorted(pair for batch in batches for pair in zip(*batch))
    candidate_pairs = [(i, j) for i in range(200) for j in range(starts[i], ends[i])]
    assert actual == [
        (a, b)
        for a, b in candidate_pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(("count", "tables"), [(10**5, 5), (10**8, 15), (10**11, 35)])
def test_similar_fingerprints_share_bucket_across_corpus_sizes(count, tables):
    masks = bucket_masks(count, 4, 2048)
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)
