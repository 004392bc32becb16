"""Line-level deduplication: remove lines that already appear in an earlier document.

Only 128-bit line hashes are sorted: by hash, then document, then position. Range partitioning can split a frequent
line across partitions, which avoids skew. Each task streams its partition, where the first row for a hash identifies
the document that owns the line. The keep/drop decisions are encoded as one compressed bitmap per document.
"""

import zlib
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidemart.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    group_bounds,
    map_batches,
    select_text_bytes,
)
from tidemart.session import materialize, materialize_as_parquet

# A bitmap is only valid for one text, so the key includes a text hash to distinguish rows with the same id.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_LINE_POSITION_SCHEMA = "doc_id long, text_hash long, position int"


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped` and the deduplicated `text` for each row. See `build_keep_bitmaps`.

    Null or empty text counts as one empty line. If every line is dropped, the text is an empty string.
    """
    return _apply_bitmaps(
        _select_hashed_texts(docs), build_keep_bitmaps(docs, min_length)
    )


def without_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove duplicate lines from `text`, preserving all columns. Texts without duplicate lines are unchanged."""
    aliases = {
        name: f"other_{i}" for i, name in enumerate(docs.columns) if name != "text"
    }
    renamed = docs.toDF(*(aliases.get(name, name) for name in docs.columns))
    flagged = renamed.withColumns(
        {"doc_id": F.col(aliases["doc_id"]), "has_text": F.col("text").isNotNull()}
    )
    deduped = _apply_bitmaps(
        _select_hashed_texts(flagged, "has_text", *aliases.values()),
        build_keep_bitmaps(docs, min_length),
    )
    deduped = deduped.withColumn("text", F.when(F.col("has_text"), F.col("text")))
    return deduped.select(renamed.columns).toDF(*docs.columns)


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return `doc_id`, `text_hash` and a `bitmap` (see `filter_lines_by_bitmap`) for each text with lines to drop.

    Lines are split on line feeds and normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line
    of at least `min_length` code points is kept only in the document with the smallest id that contains it, where all
    occurrences are kept. Rows with the same id are not deduplicated against each other. Texts are never truncated.
    """
    # Range partitioning scans its input twice, so materialize the hashes to avoid rereading the texts.
    line_hashes = materialize_as_parquet(
        map_batches(
            _select_hashed_texts(docs),
            partial(_hash_lines, min_length),
            f"line binary, {_LINE_POSITION_SCHEMA}",
        )
    )
    sort_keys = ["line", "doc_id", "position"]
    sorted_lines = materialize(
        line_hashes.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )

    # Only a partition's last line can continue into the next partition, so this collects one row per partition.
    last_lines = map_batches(
        sorted_lines, _last_line_owner, "line binary, owner long"
    ).collect()
    boundary_owners = {
        bytes(line): owner for line, owner in sorted(last_lines, reverse=True)
    }

    duplicates = map_batches(
        sorted_lines,
        partial(_find_duplicate_lines, boundary_owners),
        _LINE_POSITION_SCHEMA,
    )
    duplicates = duplicates.groupBy(_DOCUMENT_KEYS).agg(
        F.collect_set("position").alias("positions")
    )
    return map_batches(
        duplicates, _encode_bitmaps, "doc_id long, text_hash long, bitmap binary"
    )


def filter_lines_by_bitmap(lines: list[bytes], bitmap: bytes) -> list[bytes]:
    """Filter by a zlib-compressed bitmap (one bit per line, MSB first, 1 = keep). Lines past its end are kept."""
    keep_mask = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
    return [*compress(lines, keep_mask), *lines[len(keep_mask) :]]


def _select_hashed_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return select_text_bytes(docs, *extra_columns).withColumn(
        "text_hash", F.xxhash64("text")
    )


def _hash_lines(min_length: int, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        hashed_lines = [
            (xxh3_128_digest(line), row_index, position)
            for row_index, text in enumerate(chunk["text"].to_pylist())
            for position, line in enumerate(map(bytes.strip, text.lower().split(b"\n")))
            if len(line.decode(errors="replace")) >= min_length
        ]
        if hashed_lines:
            hashes, row_indices, positions = map(list, zip(*hashed_lines))
            yield hashes, *chunk.select(_DOCUMENT_KEYS).take(
                row_indices
            ).columns, positions


def _with_owners(
    batches: Batches, earlier_owners: dict[bytes, int]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each sorted batch with its per-row owner ids. `earlier_owners` covers lines from earlier partitions."""
    for batch in batches:
        bounds = group_bounds(batch, ["line"])
        owners = batch["doc_id"].to_numpy()[bounds[:-1]]
        owners[0] = earlier_owners.get(batch["line"][0].as_py(), owners[0])
        earlier_owners = {batch["line"][-1].as_py(): owners[-1]}
        yield batch, np.repeat(owners, np.diff(bounds))


def _last_line_owner(batches: Batches) -> Iterator[Columns]:
    for batch, owners in deque(_with_owners(batches, {}), maxlen=1):
        yield batch["line"][-1:], owners[-1:]


def _find_duplicate_lines(
    earlier_owners: dict[bytes, int], batches: Batches
) -> Iterator[Columns]:
    for batch, owners in _with_owners(batches, earlier_owners):
        yield batch.drop_columns("line").filter(
            batch["doc_id"].to_numpy() != owners
        ).columns


def _encode_bitmaps(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        bitmaps = (
            np.packbits(np.bincount(positions.values.to_numpy()) > 0) ^ 0xFF
            for positions in batch["positions"]
        )
        yield batch["doc_id"], batch["text_hash"], [
            zlib.compress(bitmap) for bitmap in bitmaps
        ]


def _apply_bitmaps(texts: DataFrame, bitmaps: DataFrame) -> DataFrame:
    joined = texts.join(bitmaps, _DOCUMENT_KEYS, "left").drop("text_hash")
    schema = f"{joined.drop('text', 'bitmap').schema.toDDL()}, n_lines long, n_dropped long, text binary"
    return map_batches(joined, _drop_lines, schema).withColumn(
        "text", F.col("text").cast("string")
    )


def _drop_lines(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches):
        results = []
        for text, bitmap in zip(chunk["text"].to_pylist(), chunk["bitmap"].to_pylist()):
            lines = text.split(b"\n")
            retained_lines = filter_lines_by_bitmap(lines, bitmap) if bitmap else lines
            results.append(
                (
                    len(lines),
                    len(lines) - len(retained_lines),
                    b"\n".join(retained_lines),
                )
            )
        yield *chunk.drop_columns(["text", "bitmap"]).columns, *map(list, zip(*results))
