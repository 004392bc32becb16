"""Read and write token ids as compact binary files for training.

Ids are replaced by their corpus-wide frequency rank and encoded with `varint`, so the 256 most frequent take one
byte. A token store is a folder of three Parquet tables, which Spark can commit to any file system:

- `shards`: one row per document in ascending id order, with `shard`, `doc_id`, `offset` (token offset within the
  shard), `n_tokens`, and the `control` and `data` bytes. Each shard is one file.
- `ranks`: the `token_id` and `occurrences` of each `rank`.
- `manifest`: the `first_token` of each `shard`. It is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm import varint
from tidemart.llm.batches import (
    Batches,
    Columns,
    binary_array,
    iter_chunks,
    joined_bytes,
    map_batches,
    offsets,
    select_text_bytes,
)
from tidemart.llm.encoders import Encoder
from tidemart.session import new_scratch_path

# The codec makes many passes over its arrays, so they should fit in the CPU cache.
CODEC_CHUNK_BYTES = 256 << 10

_SHARD_SCHEMA = (
    "shard int, doc_id long, offset long, n_tokens long, control binary, data binary"
)


def write_token_files(
    docs: DataFrame, encoder: Encoder, store_path: str, end_id: int
) -> None:
    """Tokenize each `text`, append `end_id`, and write a new token store to `store_path`.

    A null or empty text produces only the end id. Long texts are never truncated, and duplicate rows are all
    written, adjacent to one another. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    staging_path = new_scratch_path(docs.sparkSession)
    id_type = np.min_scalar_type(max(encoder.greatest_id, end_id)).newbyteorder("<")
    tokenized = map_batches(
        select_text_bytes(docs),
        partial(_tokenize, encoder, end_id, id_type),
        "doc_id long, ids binary",
    )
    tokenized.write.parquet(staging_path, compression="zstd")
    tokenized = spark.read.schema(tokenized.schema).parquet(staging_path)

    counts = map_batches(
        tokenized, partial(_count_ids, id_type), "token_id long, occurrences long"
    )
    counts = counts.groupBy("token_id").agg(F.sum("occurrences").alias("occurrences"))
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), "token_id")) - 1
    counts.withColumn("rank", rank).write.parquet(f"{store_path}/ranks")

    sorted_docs = tokenized.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    encode = partial(_encode, _read_rank_table(spark, store_path), id_type)
    shards = map_batches(
        sorted_docs.withColumn("shard", F.spark_partition_id()), encode, _SHARD_SCHEMA
    )
    shards.write.parquet(f"{store_path}/shards", compression="zstd")

    shard_sizes = (
        _read_shards(spark, store_path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    first_token = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_sizes.select("shard", first_token.alias("first_token")).write.parquet(
        f"{store_path}/manifest"
    )


def read_token_files(spark: SparkSession, store_path: str) -> DataFrame:
    """Read a token store as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    The ids are little-endian unsigned 32-bit integers, which a loader can read with `numpy.frombuffer(ids, "<u4")`.
    """
    # The manifest has only one row per file, so it is safe to broadcast.
    shards = _read_shards(spark, store_path).join(
        F.broadcast(spark.read.parquet(f"{store_path}/manifest")), "shard"
    )
    shards = shards.selectExpr(
        "doc_id", "first_token + offset AS start", "n_tokens", "control", "data"
    )
    decode = partial(_decode, _read_rank_table(spark, store_path))
    return map_batches(
        shards, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shards(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{store_path}/shards")


def _read_rank_table(spark: SparkSession, store_path: str) -> np.ndarray:
    """Collect the token ids in rank order. The result is bounded by the tokenizer's vocabulary size."""
    ranks = spark.read.parquet(f"{store_path}/ranks").toArrow()
    return ranks.sort_by("rank")["token_id"].to_numpy().astype("<u4")


def _tokenize(
    encoder: Encoder, end_id: int, id_type: np.dtype, batches: Batches
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        ids = encoder.encode(chunk["text"])
        counts = ids.value_lengths().to_numpy()
        terminated_ids = np.insert(
            ids.flatten().to_numpy().astype(id_type), offsets(counts)[1:], end_id
        )
        yield chunk["doc_id"], binary_array(terminated_ids, offsets(counts + 1))


def _count_ids(id_type: np.dtype, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "ids"):
        counts = np.bincount(joined_bytes(chunk["ids"]).view(id_type))
        yield np.flatnonzero(counts), counts[counts > 0]


def _encode(
    ids_by_rank: np.ndarray, id_type: np.dtype, batches: Batches
) -> Iterator[Columns]:
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    token_offset = 0
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    for chunk in iter_chunks(batches, "ids", CODEC_CHUNK_BYTES):
        counts = pc.binary_length(chunk["ids"]).to_numpy() // id_type.itemsize
        ranks = ranks_by_id.take(joined_bytes(chunk["ids"]).view(id_type))
        yield chunk["shard"], chunk["doc_id"], token_offset + offsets(counts)[
            :-1
        ], counts, *varint.encode(ranks, counts)
        token_offset += len(ranks)


def _decode(ids_by_rank: np.ndarray, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "data", CODEC_CHUNK_BYTES):
        counts = chunk["n_tokens"].to_numpy()
        ranks = varint.decode(
            joined_bytes(chunk["control"]), joined_bytes(chunk["data"]), counts
        )
        yield chunk["doc_id"], chunk["start"], counts, binary_array(
            ids_by_rank.take(ranks), offsets(counts)
        )
