"""Jobs that run the operators with production settings on a directory of `documents`, `embeddings` and `pages`.

When an operator's output is as large as its input, the job returns digests that can be compared across runs.
"""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import byte_bpe
from tidemart.llm.embedding_dedup import embedding_clusters
from tidemart.llm.encoders import Encoder
from tidemart.llm.html_extraction import extract_main_text, fit_content_model
from tidemart.llm.language_id import fit_languages, identify_languages
from tidemart.llm.line_dedup import drop_repeated_lines
from tidemart.llm.mixing import CorpusMix
from tidemart.llm.neighbours import build_index, nearest_neighbours
from tidemart.llm.simhash import simhash_clusters
from tidemart.llm.substrings import remove_repeated_passages
from tidemart.llm.token_files import read_token_files, write_token_files
from tidemart.session import new_scratch_path
from tidemart.sources.topics import input_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(input_path(input_dir, table))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def get_reference_sql(job: Callable) -> str:
    """Return a job's reference DuckDB query, which reads views named after the tables. Not every job has one."""
    return (Path(__file__).parent / "sql" / f"{job.__name__}.sql").read_text("utf-8")


def simhash_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents transitively by SimHash of 4-word shingles, with a maximum Hamming distance of 4."""
    clusters = simhash_clusters(
        read_input(spark, input_dir, "documents"), shingle_words=4, max_distance=4
    )
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_file_digests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each document's location, length and checksum."""
    store_dir = output_dir or new_scratch_path(spark)
    encoder = Encoder.from_file(
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_word=True
    )
    write_token_files(
        read_input(spark, input_dir, "documents"), encoder, store_dir, END_ID
    )
    return (
        read_token_files(spark, store_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove all spans of 13 or more words that already appear in an earlier document."""
    deduped = remove_repeated_passages(
        read_input(spark, input_dir, "documents"), window_words=13
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster same-label vectors transitively at cosine similarity >= 0.93, and keep the first of each cluster."""
    return embedding_clusters(
        read_input(spark, input_dir, "embeddings"), min_cosine=0.93
    )


def byte_bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return round_trip_digests(read_input(spark, input_dir, "documents"), tokenizer_dir)


def round_trip_digests(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Return each document's `n_tokens`, SHA-256 of its token ids and decoded text, and `token_ids` if `keep_ids`."""
    ranks = byte_bpe.read_ranks(tokenizer_path(BYTE_RANKS, tokenizer_dir))
    encoded = byte_bpe.encode(docs, ranks).selectExpr(
        "*",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        *["ids AS token_ids"] * keep_ids,
    )
    return byte_bpe.decode(encoded, ranks).selectExpr(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *["token_ids"] * keep_ids,
    )


def page_main_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate such as menus, ads and comments."""
    pages = read_input(spark, input_dir, "pages")
    return extract_main_text(pages, fit_content_model(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate the corpus word count across sources with weights 1, 2, 3, sampling each document at most 3 times."""
    return CorpusMix(
        read_input(spark, input_dir, "documents"),
        SOURCE_WEIGHTS,
        budget_share=1.0,
        max_epochs=3,
    ).report()


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines of 10 or more characters that already appear in an earlier document."""
    deduped = drop_repeated_lines(
        read_input(spark, input_dir, "documents"), min_length=10
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def similar_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_input(spark, input_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), count=20
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the documents and flagging the rest `held_out`."""
    return predict_languages(read_input(spark, input_dir, "documents"))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `held_out`, `lang_pred` and `score`, using profiles fit on the training split."""
    predictions = identify_languages(docs, fit_languages(docs.filter(~_is_held_out())))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
