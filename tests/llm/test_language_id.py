import zlib
from hashlib import shake_128

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import create_df, random_text, read_parquet_rows
from tidemart.llm.language_id import compute_profiles, fit_languages, identify_languages
from tidemart.llm.queries import document_languages

SCHEMA = "doc_id long, text string, lang string"


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_parquet_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(document_languages(spark, sample_dir))
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert (
        np.mean(
            [
                labels[doc_id] == language
                for doc_id, held_out, language, _ in predictions
                if held_out
            ]
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        (
            doc_id,
            "same words",
            "secret" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else "taught",
        )
        for doc_id in range(12)
    ]
    create_df(spark, docs, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        language
        for _, _, language, _ in collect_rows(document_languages(spark, str(tmp_path)))
    } == {"taught"}


def test_edge_case_rows(spark, fragmented):
    english = "the quick brown fox and the lazy dog"
    russian = "съешь ещё этих мягких булок"
    labelled_docs = [
        (1, english, "en"),
        (2, russian, "ru"),
        (3, russian, "twin"),
        (4, None, "xx"),
        (5, "123", "xx"),
    ]
    profiles = fit_languages(
        create_df(
            spark,
            [*labelled_docs, (6, "unlabelled", None), (None, "no id", "yy")],
            SCHEMA,
        )
    )
    assert profiles.languages == ["en", "ru", "twin"]

    mostly_russian = "the dog " * 2000 + "мягких булок " * 200_000
    docs = [
        (1, None),
        (2, ""),
        (3, "12 ²½ \u0301 🙂!"),
        (4, "THE, DOG!"),
        (4, "THE, DOG!"),
    ]
    docs += [(5, mostly_russian), (6, english), (7, "字"), (None, "a")]
    predictions = sorted(
        collect_rows(identify_languages(create_df(spark, docs), profiles))
    )
    assert (
        predictions[:3] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
        and predictions[3] == predictions[4]
    )
    assert [language for _, language, _ in predictions[3:7]] == ["en", "en", "ru", "en"]
    assert (
        predictions[6][2] == pytest.approx(1)
        and predictions[7][1] in profiles.languages
    )


def test_empty_training_set(spark):
    profiles = fit_languages(create_df(spark, [], SCHEMA))
    assert_rows_equal(
        identify_languages(create_df(spark, [(1, "words")]), profiles),
        [(1, "und", 0.0)],
    )
    assert_rows_equal(identify_languages(create_df(spark, []), profiles), [])


def test_profile_is_sum_of_trigram_hypervectors():
    def encode_char(char, position):
        bits = np.unpackbits(
            np.frombuffer(shake_128(ord(char).to_bytes(4)).digest(32), np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 8 * position)

    def encode_text(text):
        return sum(
            encode_char(a, 0) * encode_char(b, 1) * encode_char(c, 2)
            for a, b, c in zip(text, text[1:], text[2:])
        )

    actual = compute_profiles(
        [b"Ab,  c1", random_text(0, 500).encode(), b"--", b"d"],
        np.array([0, 1, 2, 0]),
        256,
    )
    assert np.array_equal(
        actual,
        [
            encode_text(" ab c ") + encode_text(" d "),
            encode_text(f" {random_text(0, 500)} "),
            np.zeros(256),
        ],
    )
