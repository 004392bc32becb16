"""Language identification with hyperdimensional profiles.

Each letter is assigned a random vector of +1 and -1. A trigram's vector is the element-wise product of its letter
vectors, each rotated by its position, and a text's profile is the sum of its trigram vectors (Joshi, Halseth and
Kanerva, "Language Geometry Using Random Indexing", 2016). A language's prototype is the sum of its texts' profiles.
All sums are integers, so results do not depend on how the rows are partitioned.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.batches import (
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    select_text_bytes,
)

UNDETERMINED = "und"
DIMENSIONS = 4096
NGRAM_LETTERS = 3
# Number of texts and n-grams per matrix multiplication.
TEXT_BATCH_SIZE = 128
NGRAM_BATCH_SIZE = 512

_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model with `languages` in code point order and one row of `prototypes` per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit_languages(
    labelled_df: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit a prototype for each `lang` from the full `text` of its rows, ignoring rows with no language or no letters.

    `dimensions` must be a multiple of 8. Only the prototypes are collected to the driver: `dimensions` values each.
    """
    texts_df = select_text_bytes(
        labelled_df.withColumn("lang", F.col("lang").cast("string")), "lang"
    ).filter("lang IS NOT NULL")
    partial_sums_df = map_batches(
        texts_df, partial(_sum_profiles, dimensions), "lang string, profile array<long>"
    )
    exploded_df = partial_sums_df.selectExpr(
        "lang", "posexplode(profile) AS (dimension, part)"
    )
    totals = (
        exploded_df.groupBy("lang", "dimension")
        .agg(F.sum("part").alias("total"))
        .toArrow()
    )
    totals = totals.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    prototypes = totals["total"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    return LanguageProfiles(totals["lang"][::dimensions].to_pylist(), prototypes)


def identify_languages(docs_df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's `doc_id`, the language nearest its `text` (`lang_pred`) and their cosine similarity (`score`).

    Matching is case-insensitive, and anything other than a letter or combining mark is a word separator. Texts are
    never truncated. Ties go to the language that sorts first, and negative scores are clipped to 0. If a text is null
    or has no letters, or the model has no languages, the result is `und` with score 0. Duplicate rows each get the
    same result.
    """
    return map_batches(
        select_text_bytes(docs_df),
        partial(_predict_batches, profiles),
        "doc_id long, lang_pred string, score double",
    )


def _sum_profiles(dimensions: int, batches: Batches) -> Iterator[Columns]:
    sums = defaultdict(int)
    for chunk in iter_chunks(batches, max_bytes=1 << 20, max_rows=8 * TEXT_BATCH_SIZE):
        languages = chunk["lang"].dictionary_encode()
        profiles = compute_profiles(
            chunk["text"].to_pylist(), languages.indices.to_numpy(), dimensions
        )
        for language, profile in zip(
            languages.dictionary.to_pylist(), profiles.astype(np.int64)
        ):
            if profile.any():
                sums[language] += profile
    yield list(sums), list(sums.values())


def _predict_batches(model: LanguageProfiles, batches: Batches) -> Iterator[Columns]:
    labels = np.array([*model.languages, UNDETERMINED], object)
    prototypes = model.prototypes / np.linalg.norm(
        model.prototypes, axis=1, keepdims=True
    )
    for chunk in iter_chunks(batches, max_bytes=1 << 20, max_rows=TEXT_BATCH_SIZE):
        predictions = np.full(len(chunk), -1)
        scores = np.zeros(len(chunk))
        if model.languages:
            profiles = compute_profiles(
                chunk["text"].to_pylist(), np.arange(len(chunk)), prototypes.shape[1]
            )
            norms = np.linalg.norm(profiles, axis=1)
            is_nonzero = norms > 0
            cosines = (
                np.einsum("td,ld->tl", profiles, prototypes)[is_nonzero]
                / norms[is_nonzero, None]
            )
            predictions[is_nonzero], scores[is_nonzero] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1).clip(0, 1)
        yield chunk["doc_id"], labels[predictions], scores


def compute_profiles(
    texts: list[bytes], group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return one profile per zero-based group id by summing the vectors of all n-grams in that group's texts."""
    alphabet, ngrams, ngrams_per_text = _extract_ngrams(texts)
    # Vectors are bit-packed (a set bit means -1), so multiplication is XOR. Rotation shifts by whole bytes.
    digests = (
        shake_128(code_point.to_bytes(4)).digest(dimensions // 8)
        for code_point in alphabet.tolist()
    )
    letter_vectors = np.frombuffer(b"".join(digests), np.uint8).reshape(
        len(alphabet), -1
    )
    rotated_vectors = [
        np.roll(letter_vectors, position, axis=1) for position in range(NGRAM_LETTERS)
    ]

    group_count = int(group_ids.max()) + 1
    entries = (
        pa.array(ngrams * group_count + np.repeat(group_ids, ngrams_per_text))
        .value_counts()
        .sort(by="values")
    )
    entry_ngrams, entry_groups = np.divmod(
        entries.field("values").to_numpy(), group_count
    )
    distinct_ngrams, columns = np.unique(entry_ngrams, return_inverse=True)
    occurrences = entries.field("counts").to_numpy()

    negative_counts = np.zeros((group_count, dimensions))
    for start in range(0, len(distinct_ngrams), NGRAM_BATCH_SIZE):
        symbols_by_position = np.unravel_index(
            distinct_ngrams[start : start + NGRAM_BATCH_SIZE],
            (len(alphabet),) * NGRAM_LETTERS,
        )
        ngram_vectors = np.bitwise_xor.reduce(
            [
                vectors[symbols]
                for vectors, symbols in zip(rotated_vectors, symbols_by_position)
            ]
        )
        entry_slice = slice(
            *np.searchsorted(columns, [start, start + NGRAM_BATCH_SIZE])
        )
        counts = np.zeros((group_count, len(ngram_vectors)), np.float32)
        counts[entry_groups[entry_slice], columns[entry_slice] - start] = occurrences[
            entry_slice
        ]
        negative_counts += counts @ np.unpackbits(ngram_vectors, axis=1).astype(
            np.float32
        )
    return (
        np.bincount(group_ids, ngrams_per_text, group_count)[:, None]
        - 2 * negative_counts
    )


def _extract_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the alphabet of code points, the n-grams as base-`len(alphabet)` integers, and their count per text."""
    padded = (f" {text.decode(errors='replace').lower()} " for text in texts)
    code_points = [np.frombuffer(text.encode("utf-32-le"), "<u4") for text in padded]
    alphabet = np.flatnonzero(np.bincount(np.concatenate(code_points)))
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in alphabet]
    )
    separator = np.searchsorted(alphabet, _SPACE)
    is_letter = categories == "L"
    symbol_lookup = np.zeros(alphabet[-1] + 1, np.int64)
    symbol_lookup[alphabet] = np.where(
        is_letter | (categories == "M"), np.arange(len(alphabet)), separator
    )

    ngram_arrays = []
    for text in code_points:
        symbols = symbol_lookup.take(text)
        in_word = symbols != separator
        symbols = symbols[np.append(True, in_word[1:] | in_word[:-1])]
        count = len(symbols) - NGRAM_LETTERS + 1 if is_letter.take(symbols).any() else 0
        ngrams = symbols[:count]
        for position in range(1, NGRAM_LETTERS):
            ngrams = ngrams * len(alphabet) + symbols[position : position + count]
        ngram_arrays.append(ngrams)
    return (
        alphabet,
        np.concatenate(ngram_arrays),
        [len(ngrams) for ngrams in ngram_arrays],
    )
