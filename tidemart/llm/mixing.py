"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its shuffled documents, repeated once per epoch. A document's virtual finish time is its
source's cumulative word count divided by the source's weight. The mix merges all queues by finish time and is
truncated at the word budget. Any contiguous slice therefore has the target proportions, and when a queue is
exhausted its share is redistributed to the others by weight.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.groups import salted_lookup
from tidemart.operators.joins import null_safe_join
from tidemart.session import materialize_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Weights by source name, or a sequence assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_DOCUMENT_KEYS = ["doc_id", "source"]


class CorpusMix:
    """A weighted mix of `docs` (`doc_id`, `text`, `source`) with a budget of `budget_share` times their word count.

    Documents are sampled whole and at most `max_epochs` times, and the mix never exceeds the budget. The result is
    deterministic for the same rows and `seed`, regardless of partitioning; finish time ties are broken by source.
    Null is treated as a separate source. Sources without a positive weight and texts that are null or have no words
    are never sampled. Rows with the same id and source are all counted, and are sampled together.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget_share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        self._docs = docs.filter("doc_id IS NOT NULL")
        word_count = (
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size")
        )
        self._sizes = materialize_as_parquet(
            self._docs.select("doc_id", F.col("source").cast("string"), word_count)
        )
        sources = _with_weights(
            self._sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights,
        )
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        self.sources = _with_targets(sources, budget, max_epochs)
        self._queued = _merge_queues(
            self._sizes, self.sources, max_epochs, seed
        ).filter(F.col("sent") <= budget)

    def order(self) -> DataFrame:
        """Return one row per sampled copy: `doc_id`, `source`, 0-based `epoch` and `start`, its word offset."""
        return self._queued.selectExpr(*_DOCUMENT_KEYS, "epoch", "sent - size AS start")

    def report(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, words `taken` and `copies`, with its `source_size` and source `target`."""
        stats = null_safe_join(
            self._sizes, self._copies(), _DOCUMENT_KEYS, "left"
        ).fillna({"copies": 0})
        stats = salted_lookup(
            stats,
            self.sources.select("source", "source_size", "target"),
            ["source"],
            "doc_id",
        )
        return stats.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows of `docs` with all their columns, repeated once per sampled copy."""
        rows = self._docs.select(
            "doc_id", F.col("source").cast("string"), F.struct("*").alias("row")
        )
        sampled = null_safe_join(rows, self._copies(), _DOCUMENT_KEYS)
        return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
            "row.*"
        )

    def _copies(self) -> DataFrame:
        return self._queued.groupBy(_DOCUMENT_KEYS).agg(F.count("*").alias("copies"))


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], **sum_columns: str
) -> DataFrame:
    """Add an inclusive running total for each `output_name="input_column"` keyword. `order_by` must be a unique key.

    Rows are range-partitioned. Each partition computes a local running total, offset by the sum of earlier partitions.
    """
    partitioned = materialize_as_parquet(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    totals = partitioned.groupBy("range").agg(
        *(F.sum(column).alias(name) for name, column in sum_columns.items())
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Safe to broadcast: there is only one row per partition.
    offsets = F.broadcast(
        totals.withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
                for name in sum_columns
            }
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(column).over(running_window)
        for name, column in sum_columns.items()
    }
    return partitioned.join(offsets, "range").withColumns(running_totals).drop("range")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's `weight` and `source_start`, the total word count of the sources that sort before it."""
    sources = sources.withColumns(
        {"unnamed": F.col("source").isNull(), "one": F.lit(1)}
    )
    ranked = with_running_totals(
        sources, ["unnamed", "source"], place="one", source_end="source_size"
    )
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            ((F.col("place") - 1) % len(weights)).cast("int"),
        )
    start = F.col("source_end") - F.col("source_size")
    weighted = ranked.withColumns(
        {"weight": F.greatest(weight, F.lit(0.0)), "source_start": start}
    )
    return materialize_as_parquet(
        weighted.select("source", "source_size", "source_start", "weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's `target`: its weight times the virtual time when the budget is reached, capped at capacity.

    Sources are exhausted in order of capacity / weight. Assuming that only the sources before a given one are
    exhausted gives a lower bound on the end time. The bound is exact for the correct cutoff, so take the maximum.
    """
    capacity = F.col("source_size") * max_epochs
    active = sources.filter("weight > 0").withColumns(
        {"supply": capacity, "dry_at": capacity / F.col("weight")}
    )
    total_weight = active.agg(F.sum("weight")).first()[0] or 0.0
    cumulative = with_running_totals(
        active, ["dry_at", "source"], supplied="supply", weighed="weight"
    )
    remaining_budget = budget - F.expr("supplied - supply")
    remaining_weight = total_weight - F.expr("weighed - weight")
    end_time = (
        cumulative.agg(F.max(F.try_divide(remaining_budget, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), F.col("weight") * end_time)
    )


def _merge_queues(
    doc_sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per document and epoch with `sent`, the cumulative word count in virtual finish time order."""
    queues = (
        doc_sizes.groupBy(_DOCUMENT_KEYS)
        .agg(F.sum("size").alias("size"))
        .filter("size > 0")
    )
    queues = queues.withColumns(
        {"unnamed": F.col("source").isNull(), "lot": F.xxhash64("doc_id", F.lit(seed))}
    )
    queues = with_running_totals(
        queues, ["unnamed", "source", "lot", "doc_id"], queued="size"
    )
    queues = salted_lookup(queues, sources, ["source"], "doc_id").filter("weight > 0")

    source_words = F.expr("epoch * source_size + queued - source_start")
    schedule = queues.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    schedule = schedule.select(
        *_DOCUMENT_KEYS,
        "epoch",
        "size",
        (source_words / F.col("weight")).alias("finish")
    )
    return with_running_totals(
        schedule, ["finish", "source", "epoch", "doc_id"], sent="size"
    )
