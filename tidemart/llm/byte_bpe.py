"""Byte-level BPE that encodes each distinct word in the corpus only once.

Texts are pre-tokenized into words, the matches of the split pattern. One row per word would be several times the size
of the corpus, so each block of documents is dictionary-encoded as its distinct words plus an index per position.
The distinct words are hash-partitioned into buckets and encoded there. Their token IDs are then joined back to the
block and arranged by position. Words are deduplicated within each block, so frequent words do not skew their bucket.
"""

import base64
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers
from xxhash import xxh3_128_digest, xxh32_intdigest

from tidemart.llm.batches import (
    Batches,
    Columns,
    gather_and_concat_lists,
    iter_chunks,
    sort_partitions_by_id,
    list_array,
    map_batches,
    map_cogroups,
    offsets,
    get_shuffle_partitions,
    select_text_bytes,
)
from tidemart.session import materialize_as_parquet

# The pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 8 << 20
# Use one bucket per shuffle partition, with this minimum. A bucket that exceeds the word cache re-encodes some words.
MIN_BUCKETS = 128
WORDS_PER_BUCKET = 500_000
# Decoding looks up this many consecutive IDs per row, because per-row overhead far exceeds the cost of a join probe.
IDS_PER_ROW = 16

# This byte never occurs in valid UTF-8.
_WORD_TERMINATOR = b"\xff"
_ASCII = bytes(range(128))

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a vocabulary file with one token per line: its Base64-encoded bytes and its rank, which is also its ID."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs_df: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each document's `text` and return its `doc_id` and token `ids`, without special tokens.

    Null or empty text produces no IDs. Texts and words are never truncated. Ties between pairs in a word merge
    leftmost first. Duplicate input rows each produce an output row.
    """
    texts_df = sort_partitions_by_id(select_text_bytes(docs_df)).withColumn(
        "row", F.monotonically_increasing_id()
    )
    schema = "block binary, doc_ids array<long>, word_counts array<int>, words binary, positions binary"
    blocks_df = map_batches(
        texts_df, partial(_pretokenize_blocks, pattern, block_bytes), schema
    ).repartition("block")

    buckets = max(MIN_BUCKETS, get_shuffle_partitions(docs_df))
    words_df = map_batches(
        blocks_df,
        partial(_build_word_requests, buckets),
        "block binary, bucket int, words binary",
    )
    words_df = words_df.repartition(
        get_shuffle_partitions(docs_df), "bucket"
    ).sortWithinPartitions("bucket")
    ids_df = map_batches(
        words_df,
        partial(_encode_word_requests, ranks),
        "block binary, bucket int, id_counts binary, ids binary",
    )
    return map_cogroups(
        blocks_df,
        ids_df,
        ["block"],
        partial(_reassemble_block, buckets),
        "doc_id long, ids array<int>",
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Replace the `ids` column with `decoded`, the concatenated bytes of those tokens.

    A null or empty array decodes to empty bytes. Null and out-of-vocabulary IDs are skipped.
    """
    # The lookup table has one row per vocabulary entry. Broadcast joins preserve row order.
    vocab = pa.table(
        {
            "token_id": pa.array(ranks.values(), pa.int32()),
            "token": pa.array(ranks.keys(), pa.binary()),
        }
    )
    vocab = F.broadcast(
        materialize_as_parquet(
            encoded_df.sparkSession.createDataFrame(vocab).coalesce(1)
        )
    )
    passthrough_df = encoded_df.drop("ids", "decoded")
    header = F.struct(
        F.lit(True),
        *(F.col(f"`{name.replace('`', '``')}`") for name in passthrough_df.columns),
    )

    starts = F.sequence(
        F.lit(1), F.greatest(F.size("ids"), F.lit(1)), F.lit(IDS_PER_ROW)
    )
    slices = F.posexplode(
        F.transform(starts, lambda start: F.slice("ids", start, IDS_PER_ROW))
    ).alias("place", "run")
    pieces_df = encoded_df.select(header.alias("head"), "ids").select("head", slices)
    for slot in range(IDS_PER_ROW):
        tokens_df = vocab.toDF(f"id_{slot}", f"token_{slot}")
        pieces_df = pieces_df.join(
            tokens_df, F.get("run", slot) == F.col(f"id_{slot}"), "left"
        )
    piece = F.concat(
        *(F.coalesce(f"token_{slot}", F.lit(b"")) for slot in range(IDS_PER_ROW))
    )
    pieces_df = pieces_df.select(
        F.expr("IF(place = 0, head, NULL) AS head"), piece.alias("piece")
    )
    return map_batches(
        pieces_df,
        _concatenate_pieces,
        passthrough_df.withColumn("decoded", F.lit(b"")).schema.toDDL(),
    )


def merge_word(word: bytes, ranks: Ranks) -> tuple[int, ...]:
    """Encode a word as token IDs, starting from single bytes and repeatedly merging the lowest-rank adjacent pair."""
    if word in ranks:
        return (ranks[word],)
    size, get_rank = len(word), ranks.get
    # The token starting at byte i ends at ends[i], and the token ending at byte i starts at starts[i].
    ends = [*range(1, size + 1), 0]
    starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], starts[end] = end, 0, start
            if start > 0 and (rank := get_rank(word[starts[start] : end])) is not None:
                heappush(heap, (rank, starts[start], start, end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(heap, (rank, start, end, ends[end]))
    return tuple([ranks[word[start:end]] for start, end in enumerate(ends) if end])


def make_word_splitter(pattern: str) -> Callable[[bytes], list[str]]:
    """Return a function that finds all matches of `pattern` in UTF-8 text.

    The regex module is faster, but classifies newly assigned characters as letters or digits before tokenizer
    libraries do. Text with a character unassigned in Python's Unicode data falls back to the tokenizers library.
    """
    fast_regex = regex.compile(pattern)
    fallback_splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def split_words(data: bytes) -> list[str]:
        text = data.decode(errors="replace")
        non_ascii = data.translate(None, _ASCII).decode(errors="replace")
        if "Cn" in map(unicodedata.category, set(non_ascii)):
            return [word for word, _ in fallback_splitter.pre_tokenize_str(text)]
        return fast_regex.findall(text)

    return split_words


def _pretokenize_blocks(
    pattern: str, block_bytes: int, batches: Batches
) -> Iterator[Columns]:
    split_words = make_word_splitter(pattern)
    for chunk in iter_chunks(batches, max_bytes=block_bytes):
        words_per_doc = [
            pa.array(split_words(text.as_py()), pa.string()) for text in chunk["text"]
        ]
        words = pa.concat_arrays(words_per_doc).dictionary_encode()
        packed_dictionary = _pack_words(words.dictionary.cast(pa.binary()).to_pylist())
        block_id = chunk["row"][0].as_py().to_bytes(8) + xxh3_128_digest(
            packed_dictionary
        )
        doc_ids = chunk["doc_id"].to_pylist()
        word_counts = [len(doc_words) for doc_words in words_per_doc]
        yield [block_id], [doc_ids], [word_counts], [packed_dictionary], [
            _pack_numbers(words.indices.to_numpy())
        ]


def _build_word_requests(buckets: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["words"]):
            words = _unpack_words(packed.as_py())
            by_bucket = {}
            for word, bucket in zip(words, _hash_to_buckets(words, buckets).tolist()):
                by_bucket.setdefault(bucket, []).append(word)
            yield [block_id] * len(by_bucket), list(by_bucket), [
                _pack_words(group) for group in by_bucket.values()
            ]


def _encode_word_requests(ranks: Ranks, batches: Batches) -> Iterator[Columns]:
    encode_word = lru_cache(WORDS_PER_BUCKET)(partial(merge_word, ranks=ranks))
    current_bucket = None
    for chunk in iter_chunks(batches, "words"):
        id_counts, ids = [], []
        for bucket, packed in zip(
            chunk["bucket"].to_pylist(), chunk["words"].to_pylist()
        ):
            if bucket != current_bucket:
                encode_word.cache_clear()
                current_bucket = bucket
            encoded_words = list(map(encode_word, _unpack_words(packed)))
            id_counts.append(
                _pack_numbers(np.fromiter(map(len, encoded_words), np.int32))
            )
            ids.append(
                _pack_numbers(np.fromiter(chain.from_iterable(encoded_words), np.int32))
            )
        yield chunk["block"], chunk["bucket"], id_counts, ids


def _reassemble_block(buckets: int, blocks: pa.Table, answers: pa.Table) -> Columns:
    (block,) = blocks.to_pylist()
    answers = answers.sort_by("bucket")
    id_counts, ids = (
        np.concatenate(
            [np.empty(0, np.int32), *map(_unpack_numbers, answers[name].to_pylist())]
        )
        for name in ("id_counts", "ids")
    )
    request_order = np.argsort(
        _hash_to_buckets(_unpack_words(block["words"]), buckets), kind="stable"
    )
    result_indices = np.argsort(request_order)[_unpack_numbers(block["positions"])]
    return block["doc_ids"], gather_and_concat_lists(
        list_array(ids, offsets(id_counts)),
        result_indices,
        offsets(block["word_counts"]),
    )


def _concatenate_pieces(batches: Batches) -> Iterator[Columns]:
    """Concatenate consecutive pieces into texts. Each text's first piece holds the passthrough columns in `head`."""
    pending_header, pending_parts = [], []
    for batch in batches:
        starts = pc.indices_nonzero(batch["head"].is_valid()).to_pylist()
        segments = list_array(batch["piece"], np.array([0, *starts, len(batch)]))
        continuation, *texts = pc.binary_join(
            segments, pa.scalar(b"", batch["piece"].type)
        ).to_pylist()
        pending_parts.append(continuation)
        if texts:
            completed_texts = [b"".join(pending_parts)] * len(pending_header) + texts[
                :-1
            ]
            headers = pa.concat_arrays([*pending_header, batch["head"].drop_null()])
            yield *headers[:-1].flatten()[1:], completed_texts
            pending_header = [headers[-1:]]
            pending_parts = texts[-1:]
    for header in pending_header:
        yield *header.flatten()[1:], [b"".join(pending_parts)]


def _hash_to_buckets(words: list[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words)) % buckets


def _pack_words(words: list[bytes]) -> bytes:
    return zstandard.compress(_WORD_TERMINATOR.join([*words, b""]))


def _unpack_words(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split(_WORD_TERMINATOR)[:-1]


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress int32 values. Grouping bytes by position compresses small integers better."""
    return zstandard.compress(
        numbers.astype("<i4").view("u1").reshape(-1, 4).T.tobytes(), 1
    )


def _unpack_numbers(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), "u1")
        .reshape(4, -1)
        .T.ravel()
        .view("<i4")
    )
