import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_rows_equal
from tests.llm.corpora import create_df, random_text, sha256, drop_null_ids, split_words
from tidemart.llm.queries import substring_dedup
from tidemart.llm.substrings import remove_repeated_passages


def reference_passage_removal(docs, window=13):
    tokenized_docs = sorted(
        (doc_id, split_words(text)) for doc_id, text in drop_null_ids(docs)
    )
    first_doc_by_ngram, results = {}, []
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for i in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(i, i + window))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


def test_substring_dedup_matches_reference_on_sample(spark, sample_dir, sample_docs):
    expected = [
        (*fields, sha256(deduped_text))
        for *fields, deduped_text in reference_passage_removal(sample_docs)
    ]
    assert any(removed_count for _, _, removed_count, _ in expected)
    assert_rows_equal(substring_dedup(spark, sample_dir), expected)


def test_edge_case_documents(spark, odd_docs):
    assert_rows_equal(
        remove_repeated_passages(create_df(spark, odd_docs)).drop("spans"),
        reference_passage_removal(odd_docs),
    )


def test_detects_13_word_but_not_12_word_duplicates_at_every_alignment(spark):
    words = [f"w{i}" for i in range(400)]
    docs = [(0, " ".join(words + words))]
    expected = [(0, [], [])]
    for shift in range(7):
        for start, length in ((50 * shift, 13), (50 * shift + 20, 12)):
            docs.append(
                (
                    len(docs),
                    " ".join(
                        [f"a{start}", *words[start : start + length], f"z{start}"]
                    ),
                )
            )
            expected.append(
                (len(expected), [1], [14]) if length == 13 else (len(expected), [], [])
            )
    docs.append((99, " ".join([*words[3:80], "gap", *words[81:200]])))
    expected.append((99, [0, 78], [77, 197]))
    assert_rows_equal(
        remove_repeated_passages(create_df(spark, docs)).select(
            "doc_id", "spans.start", "spans.stop"
        ),
        expected,
    )


@pytest.mark.parametrize(("window", "crowd"), [(8, 1000), (13, 1000), (13, 22)])
def test_two_word_vocabulary_with_mostly_false_positive_candidates(
    spark, fragmented, window, crowd
):
    rng = random.Random(window)
    docs = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 40))))
        for doc_id in rng.sample(range(999), 200)
    ]
    assert_rows_equal(
        remove_repeated_passages(create_df(spark, docs), window, crowd).drop("spans"),
        reference_passage_removal(docs, window),
    )


def test_frequent_passage_is_kept_only_in_first_document(spark):
    ids = random.Random(0).sample(range(900), 900)
    docs = [
        (
            doc_id,
            f"{random_text(doc_id, doc_id % 11)} {random_text(-1000, 30) * (doc_id % 3 == 1)} {random_text(doc_id + 2000, 9)}",
        )
        for doc_id in ids
    ]
    assert_rows_equal(
        remove_repeated_passages(create_df(spark, docs)).drop("spans"),
        reference_passage_removal(docs),
    )


def test_deduplicates_passage_across_skewed_partitions(spark):
    passage = random_text(0, 20)
    hot_partition = [
        (doc_id, f"{random_text(doc_id, doc_id % 7)} {passage}")
        for doc_id in range(10, 50)
    ]
    partitions = [
        [(1, f"x y {passage[30:]}")],
        hot_partition,
        [(99, f"z {passage[:-30]}")],
    ]
    docs_df = reduce(
        DataFrame.union,
        [create_df(spark, partition).coalesce(1) for partition in partitions],
    )
    assert_rows_equal(
        remove_repeated_passages(docs_df).drop("spans"),
        reference_passage_removal(sum(partitions, [])),
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "few words")]])
def test_empty_input_and_documents_shorter_than_window(spark, docs):
    assert_rows_equal(
        remove_repeated_passages(create_df(spark, docs)).drop("spans"),
        reference_passage_removal(docs),
    )
