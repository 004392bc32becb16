"""Copy-on-write upserts into plain Parquet directories, for clusters without a table format that supports MERGE.

A table directory contains only current rows, so any Parquet reader can use it. A write is first staged next to that
directory: the new rows, plus the unchanged rows of the files being replaced. Publishing then swaps the files and can
resume after a crash. A reader that lists the directory during a swap may miss rows, but never sees duplicates.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from posixpath import basename, dirname, join, split
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemart.operators.joins import having, lacking
from tidemart.session import new_scratch_path
from tidemart.sinks.files import Folder

# Maximum rows per file, which bounds the number of rows rewritten when one row changes.
FILE_ROWS = 250_000
# Lookups push down an IN filter for up to this many keys, and a min/max range filter beyond that.
LISTED_KEYS = 256
# Compaction interval in batches. Only small files in the partitions that the batch writes to are compacted.
FOLD_EVERY = 50
SMALL_FILE_THRESHOLD_BYTES = 1 << 20

_SCHEMA = "_schema"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]


class Table:
    """A Parquet table at `path`, partitioned by `split_by` and sorted by `cluster_by` for data skipping.

    Each instance supports one write, which returns the new rows as stored. With a `batch_id`, the write is staged
    only once across retries and is not visible until `publish`. Without one, it is published immediately.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_by: str | None = None,
        cluster_by: str | None = None,
        batch_id: int | None = None,
        run_id: str | None = None,
    ):
        self.path = path.rstrip("/")
        parent, self._name = split(self.path)
        self._spark = spark
        self._parent = Folder(spark, parent or ".")
        self._split = [split_by] if split_by else []
        self._cluster = cluster_by
        self._batch_id = batch_id
        self._run_id = run_id or uuid.uuid4().hex
        self._pending = (
            f"_pending/{self._name}-{'now' if batch_id is None else batch_id}"
        )
        if batch_id is None:
            self.publish()
        self._exists = self._parent.has(f"{self._name}/{_SCHEMA}")

    def stored(self, like: DataFrame) -> DataFrame:
        """Read the published rows, if any, using the schema of `like`."""
        return self._read([self._name] if self._exists else [], like)

    def matching(
        self, wanted: DataFrame, keys: Sequence[str], like: DataFrame | None = None
    ) -> DataFrame:
        """Return the stored rows whose `keys` occur in `wanted`, using the schema of `like` (default: `wanted`).

        `wanted` is evaluated more than once.
        """
        like = wanted if like is None else like
        if not self._exists:
            return self.stored(like)
        return having(self._candidates(wanted.select(*keys), like), wanted, keys)

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` to the table."""
        return self._commit(df)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df`."""
        return self._commit(df, overwrite=True)

    def replace(self, df: DataFrame, delete_keys: DataFrame) -> DataFrame:
        """Delete the stored rows that match `delete_keys` on all of its columns, and append `df`."""
        with self._reused(delete_keys):
            return self._commit(df, lambda _: delete_keys)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], live: Column | str | None = None
    ) -> DataFrame:
        """Upsert `df` by `keys`. Rows that do not satisfy the `live` predicate are treated as deletes."""
        if live is None:
            return self._commit(df, lambda added_df: added_df.select(*keys))
        with self._reused(df):
            return self._commit(df.filter(live), lambda _: df.select(*keys))

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        combine: Transform,
        finish: Transform | None = None,
    ) -> DataFrame:
        """Merge `df` (one row per key) with the matching stored rows using `combine`, and upsert the result.

        `finish` adds derived columns to the merged rows.
        """
        with self._reused(df):
            merged_df = (
                combine(df.unionByName(self.matching(df, keys))) if self._exists else df
            )
            return self.upsert(finish(merged_df) if finish else merged_df, keys)

    def publish(self) -> list[str]:
        """Publish the pending write, if any, resuming it if interrupted. Return the files of the added rows."""
        if not self._parent.has(self._pending):
            return []
        manifest = json.loads(self._parent.read_text(f"{self._pending}/plan.json"))
        for file in filter(self._parent.has, manifest["replaced"]):
            self._retire(file, made_by=basename(file).partition("-")[0])
        for staged_file, target in manifest["moves"].items():
            if self._parent.has(f"{self._pending}/{staged_file}"):
                self._parent.rename(f"{self._pending}/{staged_file}", target)
        for partition in set(map(dirname, manifest["replaced"])) - {self._name}:
            if self._parent.has(partition) and not self._parent.files(partition):
                self._retire(partition)
        self._retire(self._pending, made_by=manifest["run_id"])
        return [
            target
            for staged_file, target in manifest["moves"].items()
            if staged_file.startswith("added/")
        ]

    def _retire(self, name: str, made_by: str | None = None) -> None:
        """Delete a path if this run created it; otherwise archive it in `_replaced` next to the table."""
        if made_by == self._run_id:
            self._parent.delete(name)
        else:
            self._parent.rename(
                name, f"_replaced/{self._name}/{uuid.uuid4().hex[:12]}-{basename(name)}"
            )

    def _commit(
        self,
        df: DataFrame,
        get_delete_keys: Transform | None = None,
        overwrite: bool = False,
    ) -> DataFrame:
        if not self._parent.has(self._pending):
            with self._parent.staging() as staging:
                self._prepare(f"{staging}/write", df, get_delete_keys, overwrite)
                self._parent.rename(f"{staging}/write", self._pending)
        if self._batch_id is None:
            return self._read(self.publish(), df)
        return self._read([f"{self._pending}/added"], df, f"{self._pending}/added")

    def _prepare(
        self,
        staging: str,
        df: DataFrame,
        get_delete_keys: Transform | None,
        overwrite: bool,
    ) -> None:
        added_df = self._write(df, f"{staging}/added")
        if overwrite or not self._exists:
            replaced_files = [
                f"{self._name}/{file}" for file in self._parent.files(self._name)
            ]
            if replaced_files and not self._exists:
                raise FileExistsError(f"{self.path} holds files, but is not a table.")
            self._parent.write_text(
                f"{staging}/other/all/{_SCHEMA}/{uuid.uuid4().hex}.txt",
                df.schema.simpleString(),
            )
        else:
            replaced_files = self._rewrite(
                added_df,
                get_delete_keys(added_df) if get_delete_keys else None,
                f"{staging}/other",
            )
        files = [
            file
            for file in self._parent.files(staging)
            if file.endswith((".parquet", ".txt"))
        ]
        moves = {
            file: join(
                self._name, *file.split("/")[2:-1], f"{self._run_id}-{basename(file)}"
            )
            for file in files
        }
        manifest = {"run_id": self._run_id, "replaced": replaced_files, "moves": moves}
        self._parent.write_text(f"{staging}/plan.json", json.dumps(manifest))

    def _rewrite(
        self, added_df: DataFrame, delete_keys: DataFrame | None, target: str
    ) -> list[str]:
        """Return the files replaced by deletes or compaction, after writing their remaining rows to `target`."""
        files = set()
        if delete_keys is not None:
            files |= self._files_of(
                having(
                    self._candidates(delete_keys, added_df, "_metadata"),
                    delete_keys,
                    delete_keys.columns,
                )
            )
        if self._batch_id and self._batch_id % FOLD_EVERY == 0:
            partitions_df = self._candidates(
                added_df.select(*self._split), added_df, "_metadata"
            )
            files |= self._files_of(
                partitions_df.filter(
                    F.col("_metadata.file_size") < SMALL_FILE_THRESHOLD_BYTES
                )
            )
        if files:
            df = self._read(sorted(files), added_df)
            self._write(
                (
                    df
                    if delete_keys is None
                    else lacking(df, delete_keys, delete_keys.columns)
                ),
                target,
            )
        return sorted(files)

    def _files_of(self, df: DataFrame) -> set[str]:
        paths = (
            unquote(path)
            for (path,) in df.select("_metadata.file_path").distinct().collect()
        )
        return {
            join(self._name, *path.split("/")[-1 - len(self._split) :])
            for path in paths
        }

    def _candidates(self, keys_df: DataFrame, like: DataFrame, *more: str) -> DataFrame:
        """Read the stored rows that may match `keys_df`, using partition pruning and predicate pushdown."""
        folders = [self._name]
        for split_by in set(self._split) & set(keys_df.columns):
            values = keys_df.select(F.col(split_by).cast("string")).distinct().collect()
            wanted = {f"{split_by}={value or _NULL_PARTITION}" for (value,) in values}
            existing_partitions = self._parent.names(f"{self._name}/{split_by}=*")
            folders = [
                f"{self._name}/{name}"
                for name in existing_partitions
                if unquote(name) in wanted
            ]
        df = self._read(folders, like, more=more)
        if self._cluster not in keys_df.columns or not folders:
            return df
        key = F.col(self._cluster)
        key_values = [
            value
            for (value,) in keys_df.select(key)
            .dropna()
            .distinct()
            .head(LISTED_KEYS + 1)
        ]
        if len(key_values) <= LISTED_KEYS:
            return df.filter(key.isNull() | key.isin(key_values))
        return df.filter(
            key.isNull() | key.between(*keys_df.agg(F.min(key), F.max(key)).first())
        )

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        if self._cluster:
            sort_cols = [*self._split, self._cluster]
            # Also range-partition by `seq`, if present, to spread a hot key across multiple write tasks.
            output_df = df.repartitionByRange(
                *sort_cols, *{"seq"} & set(df.columns)
            ).sortWithinPartitions(*sort_cols)
        else:
            # Rebalance to avoid every task writing to every partition, while still splitting large partitions.
            output_df = df.hint("rebalance", *self._split) if self._split else df
        # Add a constant partition column, because only partitioned writes produce no data file for empty input.
        writer = output_df.withColumn("_all", F.lit(0)).write.partitionBy(
            "_all", *self._split
        )
        writer.option("maxRecordsPerFile", FILE_ROWS).parquet(
            f"{self._parent.path}/{folder}"
        )
        return self._read([folder], df, folder)

    def _read(
        self,
        names: Sequence[str],
        like: DataFrame,
        base_path: str = "",
        more: Sequence[str] = (),
    ) -> DataFrame:
        reader = self._spark.read.schema(like.schema)
        if not names:
            # limit(0) lets the optimizer detect the empty relation and eliminate joins against it.
            return reader.parquet().selectExpr(*like.columns, *more).limit(0)
        reader = reader.option(
            "basePath", f"{self._parent.path}/{base_path or self._name}"
        )
        return reader.parquet(
            *[f"{self._parent.path}/{name}" for name in names]
        ).selectExpr(*like.columns, *more)

    @contextmanager
    def _reused(self, df: DataFrame) -> Iterator[None]:
        """Cache `df` while it is matched against stored rows. Skipped on the first write, which reads it only once."""
        should_cache = self._exists and not df.is_cached
        if should_cache:
            df.persist()
        try:
            yield
        finally:
            if should_cache:
                df.unpersist()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at `path` with its saved schema, preserving column order and types even if it is empty."""
    schema_dir = Folder(spark, f"{path}/{_SCHEMA}")
    for name in schema_dir.names("*.txt"):
        schema = StructType.fromDDL(schema_dir.read_text(name))
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    raise FileNotFoundError(f"No table has been written to {path}.")


def save_table(
    df: DataFrame, output_dir: str | None, name: str, split_by: str | None = None
) -> DataFrame:
    """Overwrite a table in `output_dir` (or a scratch directory) with `df`, and read it back."""
    spark = df.sparkSession
    return Table(
        spark, f"{output_dir or new_scratch_path(spark)}/{name}", split_by
    ).overwrite(df)
