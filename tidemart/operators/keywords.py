"""Dictionary-based segmentation of search phrases into keywords.

The dictionary is never collected or copied to the executors. A join on each word's two-character prefix
finds the few words that occur in each phrase, and only those are used to segment it.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.text import ascii_lower, digest
from tidemart.operators.joins import join_dimension

# The common Chinese characters, U+4E00 to U+9FFF.
HAN_PATTERN = "[一-鿿]"


def with_dictionary_words(phrases: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each distinct `phrase` with `entries`, the lexicon rows whose Han `word` occurs in it."""
    words = lexicon.where(F.col("word").rlike(rf"\A{HAN_PATTERN}{{2,}}\z")).distinct()
    words = words.select(
        F.substring("word", 1, 2).alias("head"), F.struct("*").alias("entry")
    )

    bigrams = F.array_distinct(
        F.regexp_extract_all("phrase", F.lit(f"(?=({HAN_PATTERN}{{2}}))"))
    )
    keyed_phrases = (
        phrases.select("phrase").distinct().withColumn("key", digest("phrase"))
    )
    probes = keyed_phrases.select(
        "*", F.posexplode_outer(bigrams).alias("place", "head")
    )
    # Keep the text on only one probe row, so a long phrase is not shuffled once per character.
    probes = probes.withColumn("phrase", F.expr("IF(place > 0, NULL, phrase)"))
    candidates = join_dimension(probes, words, "head").groupBy("key")
    candidates = candidates.agg(
        F.max("phrase").alias("phrase"), F.collect_list("entry").alias("entries")
    )
    return candidates.selectExpr(
        "phrase", "filter(entries, entry -> contains(phrase, entry.word)) AS entries"
    )


def longest_match_keywords(phrases: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct `phrase` into `keywords`, in reading order, using forward maximum matching.

    Runs of ASCII letters and digits become lowercase keywords. Han text is segmented left to right by the
    longest matching dictionary word, falling back to a single character. All other characters are delimiters.
    """
    # Descending order puts a word before its prefixes, so the first matching regex alternative is the longest.
    words = F.sort_array(F.col("entries.word"), asc=False)
    pattern = F.concat_ws("|", words, F.lit(f"[a-z0-9]+|{HAN_PATTERN}"))
    keywords = F.regexp_extract_all(ascii_lower("phrase"), pattern, 0)
    return with_dictionary_words(phrases, lexicon.select("word")).select(
        "phrase", keywords.alias("keywords")
    )


def explode_keywords(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct keyword in its `phrase`, or a null `keyword` if there are none."""
    segmented = join_dimension(
        rows, longest_match_keywords(rows, lexicon), "phrase", "inner"
    )
    return segmented.withColumn(
        "keyword", F.explode_outer(F.array_distinct("keywords"))
    )


def best_segmentation_keywords(phrases: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Optimally segment each distinct Han `phrase` into `keywords`, given lexicon words with a `weight`.

    Where dictionary words overlap, prefer the fewest out-of-vocabulary characters, then the fewest
    segments, then the highest total weight.
    """
    candidates = with_dictionary_words(phrases, lexicon.select("word", "weight"))
    return candidates.select(
        "phrase",
        _find_best_segmentation("phrase", "entries.word", "entries.weight").alias(
            "keywords"
        ),
    )


def _find_best_segmentation(
    phrase_col: str, words_col: str, weights_col: str
) -> Column:
    # Nested functions are serialized by value, so executors do not need this package installed.
    def segment_text(text: str, word_weights: dict[str, float]) -> list[str]:
        lengths = sorted({1, *map(len, word_weights)})
        best = [(0, 0, 0.0, 0)] * (len(text) + 1)
        for start in reversed(range(len(text))):
            candidates = []
            for length in lengths:
                segment = text[start : start + length]
                if len(segment) == length and (length == 1 or segment in word_weights):
                    oov_count, segment_count, cost, _ = best[start + length]
                    candidates.append(
                        (
                            oov_count + (length == 1),
                            segment_count + 1,
                            cost - word_weights.get(segment, 0),
                            -length,
                        )
                    )
            best[start] = min(candidates)
        keywords, start = [], 0
        while start < len(text):
            keywords.append(text[start : start - best[start][-1]])
            start += len(keywords[-1])
        return keywords

    @F.pandas_udf("array<string>")
    def segment_batch(
        texts: pd.Series, words: pd.Series, weights: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                segment_text(text, dict(zip(*entries)))
                for text, *entries in zip(texts, words, weights)
            ]
        )

    return segment_batch(phrase_col, words_col, weights_col)
