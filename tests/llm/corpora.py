"""Small test inputs for the operators. All texts and vectors here are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = """fingerprint component_id node root salt bucket keys ids size count copies position line bitmap text_hash
row range score rank partition shard block head filter side start n_words n_lines taken target weight lang_pred
has_text other_0""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' result columns."""
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def read_parquet_rows(input_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{input_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def drop_null_ids(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, unusual characters, and duplicate texts, rows and ids."""
    base_text = random_text(1, 120)
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c "),
        (3, "One"),
        (4, "ONE\ntwo  Three"),
        (5, base_text),
        (5, base_text),
        (6, base_text),
        (7, base_text.upper()),
        (8, f"{random_text(2, 3)}\n{base_text}\n"),
        (8, f"{base_text}\n{random_text(3, 30)}"),
        (9, "İstanbul ΟΔΟΣ straße e\u0301 \u0301x 漢字かな 🙂"),
        (12, "yes\u00a0no\u2003break\x1c\x85\x00 it's 12,5 <|endoftext|>  \n\n end "),
        (10, random_text(4, 30_000)),
        (11, "ab" * 5000),
        (-3, "one two three"),
        (2**62, random_text(4, 40)),
        (None, base_text),
    ]


def reference_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (source, target)
        for source, target in edges
        if component_ids[source] != component_ids[target]
    ]:
        for source, target in unmerged_edges:
            component_ids[source] = component_ids[target] = min(
                component_ids[source], component_ids[target]
            )
    return component_ids
