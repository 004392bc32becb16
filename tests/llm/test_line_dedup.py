import random
import zlib

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    create_df,
    sha256,
    drop_null_ids,
)
from tidemart.llm.line_dedup import (
    drop_repeated_lines,
    build_keep_bitmaps,
    without_repeated_lines,
)
from tidemart.llm.queries import line_dedup


def reference_dedup(docs):
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(drop_null_ids(docs), key=lambda doc: doc[0]):
        lines = (text or "").split("\n")
        keys = [ascii_lower(line.strip(" \t\n\x0b\x0c\r")) for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def test_sample_matches_reference(spark, sample_dir, sample_docs):
    assert_rows_equal(
        line_dedup(spark, sample_dir),
        [(*fields, sha256(text)) for *fields, text in reference_dedup(sample_docs)],
    )


def test_edge_case_rows(spark, odd_docs):
    assert_rows_equal(
        drop_repeated_lines(create_df(spark, odd_docs)), reference_dedup(odd_docs)
    )


def test_duplicate_line_matching_rules(spark):
    first_text = "ten chars!\nten chars!\nééééééééé\nÉcole normale"
    docs = [
        (1, first_text),
        (2, " TEN chars!\r\nééééééééé\nécole normale\n\u00a0ten chars!\n"),
    ]
    docs_df = create_df(spark, [*docs, (3, "ten chars!"), (4, None)])
    deduped_df = without_repeated_lines(docs_df)
    expected = [
        (1, first_text),
        (2, "ééééééééé\nécole normale\n\u00a0ten chars!\n"),
        (3, ""),
        (4, None),
    ]
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df, [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected]
    )


def test_line_spanning_range_partitions_is_kept_in_one_document(spark, fragmented):
    rng = random.Random(0)
    lines = ["the most common line"] * 40 + [
        f"a rarer line, number {number}" for number in range(40)
    ]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=12)))
        for doc_id in rng.sample(range(999), 300)
    ]
    docs.append((-1, "the most common line\n" * 900))
    assert_rows_equal(
        drop_repeated_lines(create_df(spark, docs)), reference_dedup(docs)
    )


def test_bitmaps_are_compressed_and_built_only_for_changed_texts(spark):
    docs = [(1, "a repeated line"), (2, "new\n" + "a repeated line\n" * 79_999)]
    ((doc_id, _, bitmap),) = collect_rows(build_keep_bitmaps(create_df(spark, docs)))
    assert (
        doc_id == 2
        and len(bitmap) < 100
        and zlib.decompress(bitmap) == b"\x80" + bytes(9999)
    )


@pytest.mark.parametrize(
    ("docs", "expected"), [([], []), ([(1, None)], [(1, 1, 0, "")])]
)
def test_empty_input_or_null_text(spark, docs, expected):
    assert_rows_equal(drop_repeated_lines(create_df(spark, docs)), expected)
