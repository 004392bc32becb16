"""Word segmentation for mixed Chinese and Latin search phrases that improves on greedy longest matching."""

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.text import ascii_lower, digest
from tidemart.operators.joins import join_dimension
from tidemart.operators.keyed import union_by_name
from tidemart.operators.keywords import HAN_PATTERN, best_segmentation_keywords
from tidemart.session import materialize

# Units and measure words that form a single token with the preceding number.
LATIN_UNITS = "g kg mg ml l mm cm m inch mb gb tb w kw v mah hz".split()
HAN_UNITS = "个 件 只 双 条 台 套 张 本 包 袋 盒 瓶 箱 克 千克 斤 公斤 升 毫升 米 厘米 毫米 寸 英寸 元 岁 码 号 瓦 匹".split()
HAN_NUMERALS = "零一二两三四五六七八九十百千万"

# Common words that carry no search intent.
STOP_WORDS = "a an and are at by for from in is of on or the to with 的 地 得 了 吗 呢 吧 啊 和 与 或 及 在 是 有 也 都 很".split()

_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in _ASCII)


def _build_alternation(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(sorted(patterns, reverse=True)) or '(?!)'})"


_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
_CODE_PATTERN = r"[a-z]++-[0-9][a-z0-9]*+|[a-z0-9]++(?:\.[0-9]++)?"


def _tokenize(text: Column, units: Collection[str]) -> Column:
    """Split text into quantities with Latin units, Han runs with an optional leading number, codes and Latin words."""
    quantity_pattern = rf"{_NUMBER_PATTERN} ?{_build_alternation(unit for unit in units if re.fullmatch('[a-z]+', unit))}(?![a-z0-9])"
    return F.regexp_extract_all(
        text,
        F.lit(
            rf"{quantity_pattern}|(?:{_NUMBER_PATTERN})?{HAN_PATTERN}++|{_CODE_PATTERN}"
        ),
        0,
    )


def _merge_quantity_tokens(tokens: Column, units: Collection[str]) -> Column:
    # Match a number (digits or Han numerals) and its optional unit in a string of space-terminated tokens.
    unit_pattern = _build_alternation(
        " ?".join(unit) for unit in units if re.fullmatch(f"{HAN_PATTERN}+", unit)
    )
    quantity_pattern = (
        rf"(?:{_NUMBER_PATTERN} |(?:[{HAN_NUMERALS}]++ )++)(?:{unit_pattern} )?"
    )
    matches = F.regexp_extract_all(
        F.concat_ws(" ", tokens, F.lit("")), F.lit(rf"{quantity_pattern}|\S++"), 0
    )
    return F.transform(matches, lambda token: F.replace(token, F.lit(" ")))


def extract_keywords(
    phrases: DataFrame,
    lexicon: DataFrame,
    units: Collection[str] = (*LATIN_UNITS, *HAN_UNITS),
    stop_words: Collection[str] = tuple(STOP_WORDS),
) -> DataFrame:
    """Return one row per distinct phrase and `keyword`, with the phrase's `key` and `search_ct`.

    Each lexicon `word` is weighted by its general frequency (`freq`) and by how often it is searched as a
    standalone term. The weights break ties between otherwise equally good segmentations.
    """
    normalized_text = ascii_lower(F.translate("phrase", _FULL_WIDTH, _ASCII))
    keyed = phrases.withColumn("key", digest("phrase"))
    tokens = keyed.select(
        "key", "search_ct", F.explode(_tokenize(normalized_text, units)).alias("piece")
    )
    tokens = materialize(
        tokens.withColumn("phrase", F.regexp_substr("piece", F.lit(f"{HAN_PATTERN}+")))
    )
    han_tokens = tokens.filter("phrase IS NOT NULL")
    latin_tokens = tokens.filter("phrase IS NULL")

    standalone_counts = han_tokens.groupBy(F.col("phrase").alias("word")).agg(
        F.sum("search_ct").alias("typed_ct")
    )
    weighted_lexicon = join_dimension(lexicon, standalone_counts, "word").selectExpr(
        "word", "log1p(freq + coalesce(typed_ct, 0D)) AS weight"
    )
    words = F.array_prepend(
        "keywords", F.regexp_substr("piece", F.lit(_NUMBER_PATTERN))
    )
    segmented = join_dimension(
        han_tokens,
        best_segmentation_keywords(han_tokens, weighted_lexicon),
        "phrase",
        "inner",
    )

    keywords = union_by_name(
        segmented.select(
            "key",
            "search_ct",
            F.explode(_merge_quantity_tokens(words, units)).alias("keyword"),
        ),
        latin_tokens.select(
            "key", "search_ct", F.replace("piece", F.lit(" ")).alias("keyword")
        ),
    )
    return keywords.filter(~F.col("keyword").isin(list(stop_words))).distinct()
