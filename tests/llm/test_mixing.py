import struct
from collections import Counter
from fractions import Fraction

import pytest
import xxhash

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import create_df, read_parquet_rows, split_words
from tidemart.llm.mixing import CorpusMix
from tidemart.llm.queries import source_mix

SCHEMA = "doc_id long, text string, source string"


def reference_mix(docs, seed=0):
    """Return the expected report for a mix with weights 1, 2, 3, and the document ids in sampling order."""
    word_counts = {doc_id: len(split_words(text)) for doc_id, text, _ in docs}
    source_totals = Counter()
    for doc_id, _, source in docs:
        source_totals[source] += word_counts[doc_id]
    sources = sorted(source_totals, key=lambda source: (source is None, source))
    weights, targets = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while unallocated := [source for source in sources if source not in targets]:
        words_per_weight = Fraction(
            source_totals.total() - sum(targets.values()),
            sum(map(weights.get, unallocated)),
        )
        capped_targets = {
            source: 3 * source_totals[source]
            for source in unallocated
            if words_per_weight * weights[source] > 3 * source_totals[source]
        }
        targets |= capped_targets or {
            source: words_per_weight * weights[source] for source in unallocated
        }

    def hash_doc_id(doc):
        hasher = xxhash.xxh64(
            struct.pack("<i", seed),
            xxhash.xxh64(struct.pack("<q", doc[0]), 42).intdigest(),
        )
        return struct.unpack(">q", hasher.digest())

    queue, cumulative_words = [], Counter()
    for doc_id, _, source in sorted(docs, key=hash_doc_id) * 3:
        cumulative_words[source] += word_counts[doc_id]
        if word_counts[doc_id]:
            queue.append(
                (
                    Fraction(cumulative_words[source], weights[source]),
                    source is not None,
                    source,
                    doc_id,
                )
            )
    sampled_ids = []
    remaining_budget = source_totals.total()
    for *_, doc_id in sorted(queue):
        if (remaining_budget := remaining_budget - word_counts[doc_id]) >= 0:
            sampled_ids.append(doc_id)
    sample_counts = Counter(sampled_ids)
    report = [
        (
            row_id,
            word_counts[row_id],
            source_totals[source],
            float(targets[source]),
            word_counts[row_id] * sample_counts[row_id],
            sample_counts[row_id],
            source,
        )
        for row_id, _, source in docs
    ]
    return report, sampled_ids


def test_sample_matches_reference(spark, sample_dir):
    expected, _ = reference_mix(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text", "source")
    )
    assert_rows_equal(source_mix(spark, sample_dir), expected)


def test_skewed_small_and_null_sources(spark, fragmented):
    sources = (
        ["Big"] * 300
        + ["a"] * 8
        + ["é"] * 60
        + ["\uffee"] * 5
        + ["🙂"] * 90
        + [None] * 40
        + [""] * 30
    )
    docs = [
        (doc_id, "w " * (doc_id % 7), source) for doc_id, source in enumerate(sources)
    ] + [(999, None, "blank")]
    expected, expected_order = reference_mix(docs, seed=5)
    mix = CorpusMix(create_df(spark, docs, SCHEMA).repartition(5), (1, 2, 3), seed=5)
    assert_rows_equal(mix.report(), expected)
    assert [
        doc_id for doc_id, *_ in collect_rows(mix.order().orderBy("start"))
    ] == expected_order
    for source in set(sources):
        source_rows = [row for row in expected if row[-1] == source]
        assert sum(row[4] for row in source_rows) == pytest.approx(
            source_rows[0][3], abs=6
        )
    assert {row[5] for row in expected if row[-1] == "a" and row[1]} == {3}


def test_named_weights_with_duplicate_rows_and_long_text(spark):
    long_text = "w " * 50_000
    docs = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, long_text, None),
        (3, "c", "unnamed"),
        (4, "", "x"),
        (None, "d", "x"),
    ]
    docs_df = create_df(spark, docs, SCHEMA)
    mixed_df = CorpusMix(
        docs_df, {"x": 0.5, None: 2}, budget_share=5, max_epochs=2
    ).documents()
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(mixed_df.select("doc_id", "text", "source"), docs[:3] * 2)


@pytest.mark.parametrize(
    ("docs", "expected"), [([], []), ([(1, None, None)], [(1, 0, 0, 0.0, 0, 0, None)])]
)
def test_empty_input_or_null_text(spark, docs, expected):
    assert_rows_equal(
        CorpusMix(create_df(spark, docs, SCHEMA), (1, 2, 3)).report(), expected
    )
