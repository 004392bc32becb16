import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import create_df, random_text, drop_null_ids
from tidemart.llm import encoders, varint
from tidemart.llm.batches import joined_bytes
from tidemart.llm.encoders import Encoder
from tidemart.llm.queries import WORD_TOKENIZER, token_file_digests, tokenizer_path
from tidemart.llm.token_files import read_token_files, write_token_files


def reference_token_ids(docs, tokenizer_name=WORD_TOKENIZER):
    encode = Tokenizer.from_file(tokenizer_path(tokenizer_name)).encode
    return sorted(
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in drop_null_ids(docs)
    )


def test_digests_match_reference_tokenizer_on_sample(spark, sample_dir, sample_docs):
    encoded = reference_token_ids(sample_docs)
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert_rows_equal(token_file_digests(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_sorted_shards(
    spark, odd_docs, output, fragmented, name, by_word
):
    write_token_files(
        create_df(spark, odd_docs),
        Encoder.from_file(tokenizer_path(name), by_word),
        output,
        end_id=1,
    )
    actual = sorted(collect_rows(read_token_files(spark, output)))
    expected = reference_token_ids(odd_docs, name)
    assert (
        sorted(
            (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, *_, ids in actual
        )
        == expected
    )
    assert [row[1] for row in actual] == list(
        accumulate((len(ids) // 4 for *_, ids in actual[:-1]), initial=0)
    )

    shard_files = sorted(Path(output, "shards").glob("*.parquet"))
    assert len(shard_files) > 1
    assert [
        row["doc_id"] for file in shard_files for row in pq.read_table(file).to_pylist()
    ] == [row[0] for row in expected]
    token_counts = Counter(token for _, ids in expected for token in ids)
    ranked_ids = (
        pq.read_table(f"{output}/ranks").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_ids == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_empty_store_can_be_read_but_not_overwritten(spark, output):
    encoder = Encoder.from_file(tokenizer_path(WORD_TOKENIZER))
    write_token_files(create_df(spark, []), encoder, output, end_id=1)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(create_df(spark, [(1, "more")]), encoder, output, end_id=1)
    assert_rows_equal(read_token_files(spark, output), [])


def test_encodes_words_beyond_cache_capacity(monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED_WORDS", 50)
    word_encoder, text_encoder = (
        Encoder.from_file(tokenizer_path(WORD_TOKENIZER), by_word)
        for by_word in (True, False)
    )
    unicode_text = " ".join(
        f"a{chr(code_point)}B {chr(code_point)}" for code_point in range(0x3100)
    )
    for texts in (
        [""],
        [random_text(1, 30)],
        [random_text(1, 1500), " "],
        [random_text(1, 1500), unicode_text],
    ):
        column = pa.array(texts, pa.binary())
        assert word_encoder.encode(column) == text_encoder.encode(column)


def test_large_token_ids_and_variable_length_unknown_tokens(spark, output):
    tokenizer = Tokenizer(models.WordLevel({"known": 70_000, "?": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    write_token_files(
        create_df(spark, [(1, "other known x")]),
        Encoder(tokenizer.to_str(), by_word=True),
        output,
        end_id=0,
    )
    assert_rows_equal(
        read_token_files(spark, output),
        [(1, 0, 4, struct.pack("<4I", 3, 70_000, 3, 0))],
    )


def test_varint_byte_layout():
    control, data = varint.encode(
        np.array([1, 256, 65536, 2**24, 255, 7]), np.array([5, 0, 1])
    )
    assert control.to_pylist() == [bytes([0b11100100, 0]), b"", b"\0"]
    assert data.to_pylist() == [bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255]), b"", b"\7"]


def test_varint_round_trips_all_widths_and_rejects_truncated_data():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 12, 300)
    values = rng.integers(0, 2**32, counts.sum()) >> rng.integers(0, 33, counts.sum())
    control, data = map(joined_bytes, varint.encode(values, counts))
    assert varint.decode(control, data, counts).tolist() == values.tolist()
    with pytest.raises(ValueError, match="data bytes"):
        varint.decode(control, data[:-1], counts)
