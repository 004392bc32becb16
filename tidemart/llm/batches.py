"""Helpers for running NumPy code on a task's Arrow batches in bounded-size chunks."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
# The columns of one output batch, in schema order.
Columns = Sequence[Sequence | np.ndarray | pa.Array]

CHUNK_BYTES = 4 << 20


def select_text_bytes(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, `text` as UTF-8 bytes (empty if null) and `extra_cols`, dropping rows with a null ID."""
    text_bytes = (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )
    return docs_df.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_bytes, *extra_cols
    )


def sort_partitions_by_id(texts_df: DataFrame) -> DataFrame:
    """Sort each partition by ID so that a retried task produces the same chunks and output rows."""
    return texts_df.sortWithinPartitions("doc_id", "text")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to the non-empty Arrow batches of each partition."""
    to_batch = _make_batch_factory(df, schema)

    def process_partition(batches: Batches) -> Batches:
        # Workers are reused, and Arrow's memory pool would otherwise retain each worker's peak allocation.
        pa.default_memory_pool().release_unused()
        yield from map(to_batch, func(filter(len, batches)))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller must ensure that each group fits in memory."""
    to_batch = _make_batch_factory(df, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(to_batch(func(group))), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames and pass `func` one table from each side."""
    to_batch = _make_batch_factory(left_df, schema)
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(to_batch(func(left, right))), schema
    )


def _make_batch_factory(
    df: DataFrame, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    # Add the package root to PYTHONPATH for local workers. Remote workers get the package from --py-files.
    worker_env = df.sparkSession.sparkContext.environment
    package_root = str(Path(__file__).resolve().parents[2])
    paths = [
        *filter(None, worker_env.get("PYTHONPATH", "").split(os.pathsep)),
        package_root,
    ]
    worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def iter_chunks(
    batches: Batches,
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_rows` rows and `max_bytes` in `column`. An oversized value gets its own slice."""
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(
                    np.searchsorted(
                        byte_offsets, byte_offsets[start] + max_bytes, "right"
                    )
                )
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal, non-null `keys`, followed by the row count."""
    key_changed = np.zeros(len(batch) - 1, bool)
    for key in keys:
        key_changed |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches. Yield each batch with its `group_bounds`."""
    pending = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        bounds = group_bounds(batch, keys)[:-1]
        pending = [batch.slice(bounds[-1])]
        if bounds[-1]:
            yield batch.slice(0, bounds[-1]), bounds
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `lengths`."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Split `values` into an Arrow list array at the offsets in `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """View the buffer of `values` as an Arrow binary array, split at the element offsets in `bounds`."""
    offsets_buffer = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def joined_bytes(strings: pa.Array) -> np.ndarray:
    """Concatenate a column's byte strings into a single uint8 array."""
    return np.frombuffer(b"".join(strings.to_pylist()), np.uint8)


def gather_and_concat_lists(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """Gather the lists at `indices` and concatenate them within each segment delimited by `bounds`."""
    gathered = lists.take(indices)
    return list_array(gathered.values, gathered.offsets.to_numpy()[bounds])
