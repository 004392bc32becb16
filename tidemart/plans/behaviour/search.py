"""Search phrase and keyword reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.text import ascii_lower
from tidemart.operators.joins import null_safe_join, join_dimension
from tidemart.operators.keyed import sum_by, get_top_n_by_key
from tidemart.operators.keywords import (
    HAN_PATTERN,
    explode_keywords,
    longest_match_keywords,
)
from tidemart.operators.segmentation import extract_keywords
from tidemart.session import materialize
from tidemart.sources.dimensions import read_lexicon, read_search_terms
from tidemart.sources.logs import extract_searches
from tidemart.sources.topics import LOG_TOPIC, SENTENCE_SEARCH_TOPIC, read_messages


def _count_phrases(
    spark: SparkSession, input_dir: str, *keys: str, topic: str = LOG_TOPIC
) -> DataFrame:
    searches = extract_searches(read_messages(spark, input_dir, topic))
    return materialize(
        searches.groupBy(*keys, "phrase").agg(F.count("*").alias("search_ct"))
    )


def search_phrase_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the keywords of each distinct phrase, with their first position and the phrase's search count."""
    keywords = explode_keywords(
        _count_phrases(spark, input_dir), read_lexicon(spark, input_dir)
    )
    return keywords.selectExpr(
        "phrase",
        "keyword",
        "int(array_position(keywords, keyword)) AS first_pos",
        "search_ct",
    )


def top_keywords_daily(
    spark: SparkSession, input_dir: str, size: int = 20
) -> DataFrame:
    """Return the top `size` keywords per day by search count, along with their counts for the previous day."""
    keywords = explode_keywords(
        _count_phrases(spark, input_dir, "dt"), read_lexicon(spark, input_dir)
    )
    occurrences = keywords.filter("keyword IS NOT NULL").selectExpr(
        "dt", "keyword", "search_ct AS keyword_count"
    )
    counts = sum_by(occurrences, ["dt", "keyword"])
    previous_counts = counts.selectExpr(
        "date_add(dt, 1) AS dt", "keyword", "keyword_count AS previous_count"
    )
    top_keywords = get_top_n_by_key(
        counts, ["dt"], size, F.desc("keyword_count"), "keyword"
    )
    return null_safe_join(
        top_keywords, previous_counts, ["dt", "keyword"], "left"
    ).selectExpr(
        "dt",
        "rank_no",
        "keyword",
        "keyword_count",
        "coalesce(previous_count, 0) AS previous_count",
    )


def frequent_search_phrases(
    spark: SparkSession, input_dir: str, one_in: int = 200
) -> DataFrame:
    """Return the trimmed, lowercased phrases that account for at least 1 / `one_in` of all searches.

    Counts are exact: map-side aggregation makes counting cheap compared with parsing.
    """
    searches = extract_searches(read_messages(spark, input_dir, LOG_TOPIC)).select(
        ascii_lower(F.trim("phrase")).alias("phrase")
    )
    counts = (
        searches.filter("phrase != ''")
        .groupBy("phrase")
        .agg(F.count("*").alias("search_ct"))
    )
    counts = counts.withColumn("total_ct", counts.agg(F.sum("search_ct")).scalar())
    return counts.filter(F.col("search_ct") * one_in >= F.col("total_ct"))


def keyword_smart_segmentation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count searches and distinct phrases per keyword using context-aware segmentation.

    Overlapping words are resolved over the whole phrase, quantities and model codes remain single tokens,
    and stop words are dropped.
    """
    lexicon = read_lexicon(spark, input_dir).withColumn("freq", F.lit(0))
    return _count_keywords(extract_keywords(_count_phrases(spark, input_dir), lexicon))


def sentence_search_keywords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count searches and distinct phrases per keyword for full-sentence search.

    The search term dictionary defines units, stop words and the frequencies that break ties between segmentations.
    A word that is both a unit and a stop word is kept as part of a quantity and dropped elsewhere.
    """
    terms = read_search_terms(spark, input_dir)
    # Safe to collect: units and stop words are closed word classes with at most a few hundred entries.
    tagged_terms = terms.filter(
        F.arrays_overlap("kinds", F.lit(["unit", "stop"]))
    ).collect()
    units, stop_words = (
        [term.word for term in tagged_terms if kind in term.kinds]
        for kind in ("unit", "stop")
    )
    phrases = _count_phrases(spark, input_dir, topic=SENTENCE_SEARCH_TOPIC)
    return _count_keywords(extract_keywords(phrases, terms, units, stop_words))


def _count_keywords(keywords: DataFrame) -> DataFrame:
    return keywords.groupBy("keyword").agg(
        F.sum("search_ct").alias("keyword_count"), F.count("*").alias("phrase_ct")
    )


def lexicon_candidates(
    spark: SparkSession, input_dir: str, min_contexts: int = 2
) -> DataFrame:
    """Find likely out-of-vocabulary words: Han sequences that are segmented into single characters.

    To filter out typos, a candidate must appear in at least `min_contexts` distinct runs of Han text.
    """
    phrases = _count_phrases(spark, input_dir)
    han_runs = phrases.withColumn(
        "phrase", F.explode(F.regexp_extract_all("phrase", F.lit(f"{HAN_PATTERN}+"), 0))
    )
    han_runs = sum_by(han_runs, ["phrase"])
    segmented = join_dimension(
        han_runs,
        longest_match_keywords(han_runs, read_lexicon(spark, input_dir)),
        "phrase",
        "inner",
    )

    unmatched_text = F.expr(
        "array_join(transform(keywords, word -> IF(length(word) = 1, word, ' ')), '')"
    )
    unknown_words = F.array_distinct(
        F.regexp_extract_all(unmatched_text, F.lit(f"{HAN_PATTERN}{{2,}}"), 0)
    )
    candidates = (
        segmented.withColumn("word", F.explode(unknown_words))
        .groupBy("word")
        .agg(
            F.sum("search_ct").alias("use_ct"),
            F.count("*").alias("context_ct"),
            F.expr("sum(IF(word = phrase, search_ct, 0)) AS alone_ct"),
        )
    )
    return candidates.filter(F.col("context_ct") >= min_contexts)
