import random
import sys
import unicodedata

import pytest
import regex
import tiktoken

from tests.compare import assert_rows_equal
from tests.llm.corpora import create_df, sha256, drop_null_ids
from tidemart.llm.byte_bpe import SPLIT_PATTERN, decode, encode, merge_word, read_ranks
from tidemart.llm.queries import BYTE_RANKS, byte_bpe_round_trip, tokenizer_path


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def library_ids(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_matches_tiktoken_and_round_trips(
    spark, sample_dir, sample_docs, library_ids
):
    encoded = [(doc_id, library_ids(text), text) for doc_id, text in sample_docs]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert_rows_equal(byte_bpe_round_trip(spark, sample_dir), expected)


def test_edge_case_rows(spark, odd_docs, ranks, library_ids, fragmented):
    encoded_df = encode(create_df(spark, odd_docs), ranks, block_bytes=500).selectExpr(
        "*", "ids AS token_ids"
    )
    expected = [
        (doc_id, library_ids(text or ""), (text or "").encode())
        for doc_id, text in drop_null_ids(odd_docs)
    ]
    assert_rows_equal(decode(encoded_df, ranks), expected)


def test_new_unicode_letters_and_digits_match_tiktoken(
    spark, odd_docs, ranks, library_ids
):
    unassigned_chars = "".join(
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) == "Cn"
    )
    # A contraction is a separate token after a letter or digit, but not after a symbol.
    texts = [
        f"{char}'s {char}'ll"
        for char in regex.findall(r"[\p{L}\p{N}]", unassigned_chars)
    ]
    texts += [f"{unassigned_chars[0]} {text}" for _, text in odd_docs if text]
    expected = [(doc_id, library_ids(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(encode(create_df(spark, list(enumerate(texts))), ranks), expected)


@pytest.mark.parametrize("docs", [[], [(1, None), (1, None), (2, "")]])
def test_empty_input_or_empty_text(spark, ranks, docs):
    assert_rows_equal(
        decode(encode(create_df(spark, docs), ranks), ranks),
        [(doc_id, b"") for doc_id, _ in docs],
    )


def test_decode_skips_unknown_ids_and_preserves_other_columns(spark):
    rows = [("x", None, [0, None, 7, 1, 0]), (None, 2, None), ("y", 3, [])]
    encoded_df = spark.createDataFrame(
        rows, "head string, token int, ids array<int>"
    ).coalesce(1)
    assert_rows_equal(
        decode(encoded_df, {b"a": 0, b"\xc3": 1}),
        [("x", None, b"a\xc3a"), (None, 2, b""), ("y", 3, b"")],
    )


def test_tied_pairs_merge_leftmost_first(ranks, library_ids):
    rng = random.Random(0)
    for _ in range(2000):
        word = "".join(
            rng.choices(rng.choice(["a", "ab", "eré漢", "=-"]), k=rng.randint(1, 40))
        )
        assert list(merge_word(word.encode(), ranks)) == library_ids(word)
