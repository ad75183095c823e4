"""Texts that are one typing error apart, without comparing all pairs.

Two texts that differ by one added, missing, replaced or swapped character become
equal when one character is taken out of each (or of the longer one). Every text is
therefore listed under itself and under what is left without each of its characters;
texts that meet under a key are checked by the places of the missing characters. A
key of n characters holds at most n + 1 texts for each letter of the alphabet, so no
key becomes hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_error_apart(texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct texts in ``text`` that one typing error turns into one another, ``a`` first.

    Characters are code points. Missing texts have no pair; the empty text has one with each single character.
    """
    text = F.col("text")
    places = F.sequence(F.lit(0), F.length("text"))  # place 0 takes nothing out
    listed = texts.where(text.isNotNull()).select("text").distinct().select("text", F.explode(places).alias("at"))
    key = F.when(F.col("at") == 0, text).otherwise(
        F.concat(F.substring(text, F.lit(1), F.col("at") - 1), F.substring(text, F.col("at") + 1, F.length("text"))))
    gone = F.when(F.col("at") > 0, F.substring(text, F.col("at"), F.lit(1)))
    listed = listed.select("text", "at", key.alias("key"), gone.alias("gone"))
    a, b = listed.alias("a"), listed.alias("b")
    added = (F.col("a.at") == 0) != (F.col("b.at") == 0)
    replaced = F.col("a.at") == F.col("b.at")
    swapped = (F.abs(F.col("a.at") - F.col("b.at")) == 1) & (F.col("a.gone") == F.col("b.gone"))
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.text") < F.col("b.text")))
    # A text under itself meets a shorter one's key only if they are equal, so one side at 0 means an added character.
    return met.where(added | replaced | swapped).select(F.col("a.text").alias("a"), F.col("b.text").alias("b")).distinct()
