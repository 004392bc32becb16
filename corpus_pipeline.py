"""Turn raw documents into training tokens: language filtering, line and near-duplicate removal, mixing, tokenization.

Each stage takes a session, the previous stage's output, and the input directory. All stages except the last preserve
their input columns. Rows with a null `doc_id` are dropped, and empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.language_id import UNDETERMINED
from tidemart.llm.line_dedup import without_repeated_lines
from tidemart.llm.mixing import CorpusMix
from tidemart.llm.queries import (
    SOURCE_WEIGHTS,
    predict_languages,
    read_input,
    round_trip_digests,
)
from tidemart.llm.simhash import simhash_clusters
from tidemart.operators.keyed import get_top_n_by_key
from tidemart.session import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is undetermined: null or letterless texts, or all documents if none is labelled.

    Rows that share an id are all kept if any of them has a detected language.
    """
    identified_df = predict_languages(docs).filter(F.col("lang_pred") != UNDETERMINED)
    return _filter_by_ids(docs, identified_df).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each only in the first document that contains it, and recompute `n_chars`.

    A document is kept even if all its lines are removed. Null text remains null.
    """
    deduped_df = without_repeated_lines(docs, min_length=10)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster; null and blank texts form one cluster.

    If several rows share that id, keep the one whose text sorts last.
    """
    canonical_df = simhash_clusters(docs, shingle_words=4, max_distance=4).filter(
        "doc_id = component_id"
    )
    return get_top_n_by_key(
        _filter_by_ids(docs, canonical_df), ["doc_id"], 1, F.desc("row.text")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, using each row up to three times with its original id. Drop blank texts."""
    return CorpusMix(docs, SOURCE_WEIGHTS, budget_share=1.0, max_epochs=3).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `token_ids` for each row, with digests of the ids and the decoded text. Null text yields no tokens."""
    return round_trip_digests(docs, keep_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def _filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Semi-join `docs` with `ids_df`, returning `doc_id` and a `row` struct that avoids column name collisions."""
    return docs.select("doc_id", F.struct("*").alias("row")).join(
        ids_df.select("doc_id"), "doc_id", "left_semi"
    )
