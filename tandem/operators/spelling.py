"""One spelling for each word of a table of pairs, whatever the case or Unicode form it was written in."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tandem.session import materialize


class CleanPairs(NamedTuple):
    """``spellings``: ``token, main_token, occurrences`` of every token; ``pairs``: the pairs in main spelling."""

    spellings: DataFrame
    pairs: DataFrame


@F.pandas_udf(StringType())
def _word(tokens: pd.Series) -> pd.Series:
    """What all spellings of a word have in common: composed, in lower case, and composed again."""
    composed = tokens.map(lambda token: unicodedata.normalize("NFC", token).lower())
    return composed.map(lambda token: unicodedata.normalize("NFC", token))


def clean_pairs(pairs: DataFrame, key: str = "line_id") -> CleanPairs:
    """Take each ``key`` once and write every token of ``source`` and ``target`` in the main spelling of its word.

    A word's main spelling is the token that occurs most often on either side, ties going to the smallest one.  Punctuation and
    accents tell words apart.  Both results are written tables.  Python sees each distinct token once.
    """
    once = materialize(pairs.select(key, "source", "target").dropDuplicates([key]), "pairs-once")
    tokens = once.select(F.explode(F.array("source", "target")).alias("token")).groupBy("token").agg(F.count("*").alias("occurrences"))
    tokens = materialize(tokens.withColumn("word", _word("token")), "token-words")
    main = tokens.groupBy("word").agg(F.min(F.struct(-F.col("occurrences"), "token"))["token"].alias("main_token"))
    spellings = materialize(tokens.join(main, "word").select("token", "main_token", "occurrences"), "token-spellings")
    # Most tokens are spelled as they should be, so only the others are looked up.
    changed = spellings.where("token != main_token")
    clean = once
    for side in ("source", "target"):
        names = changed.select(F.col("token").alias(side), F.col("main_token").alias("_main"))
        clean = clean.join(names, side, "left").withColumn(side, F.coalesce("_main", side)).drop("_main")
    return CleanPairs(spellings, materialize(clean.select(key, "source", "target"), "clean-pairs"))
