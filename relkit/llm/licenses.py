"""Finding licence notices in documents.

Every pair of neighbouring words of every document is joined to the places where
that pair stands in a known notice. A pair at word ``p`` of the document and at
word ``q`` of the notice votes for the diagonal ``p - q``, the word where the
notice would start. Votes are gathered per diagonal; a word added to or missing
from a copy shifts the rest of it to a neighbouring diagonal, so near diagonals
are merged. A span is then verified: what counts is not the number of votes but how
many different pairs of the notice stand in their places, so that a phrase that is
written again and again is no licence.

The known notices are a fixed list in this module, so the join broadcasts them
and no document text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.llm.words import plain_word_array
from relkit.sources.tables import read_shared

#: Names of licences that must stand word for word, and their labels.
PHRASES = [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]

#: Opening words of common licence texts and notices; copies may differ a little.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance "
     "with the license", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license as published by the free software foundation", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted", "isc"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by nd 4 0", "cc-by-nd"),
    ("creative commons attribution 4 0 international license", "cc-by"),
    ("creative commons attribution sharealike 4 0 international license", "cc-by-sa"),
    ("creative commons attribution noncommercial 4 0 international license", "cc-by-nc"),
]

#: Share of a notice's word pairs that a copy must hold.
LEAST_COVERAGE = 0.85
#: Words that a copy of a notice may add or miss between two matching parts.
SLACK = 2

_END = -1  # stands for the end of a document in place of a notice


def _pair_hash(word: Column, following: Column) -> Column:
    """64-bit hash of two words; 0, which no pair is expected to have, without a first word."""
    return F.when(word.isNull(), F.lit(0).cast("bigint")).otherwise(F.xxhash64(word, following))


def notice_pairs(spark: SparkSession) -> DataFrame:
    """The hash of every word pair of every known notice, and a hash that marks the end of each document."""
    rows = [(None, _END, 0, 1, False, None)]  # offsets are bits of a number: up to 64 pairs
    for number, (text, label) in enumerate(PHRASES + NOTICES):
        words = text.split()
        for offset, pair in enumerate(zip(words, words[1:])):
            rows.append((" ".join(pair), number, offset, len(words) - 1, number < len(PHRASES), label))
    return spark.createDataFrame(
        rows, "pair string, notice int, offset int, n_pairs int, exact boolean, label string"
    ).withColumn("pair", _pair_hash(F.get(F.split("pair", " "), F.lit(0)), F.get(F.split("pair", " "), F.lit(1))))


def licence_spans(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence span, and one per document that gives its length.

    Columns: ``row`` (a number for each input row, so that repeated ids stay
    apart), ``id``, ``label``, ``exact``, ``start`` (word, from 0) and
    ``coverage``; the length row has ``start`` = number of words and no label.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        plain_word_array(F.col(text_col)).alias("words"),
    )
    pairs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))
    end = F.array(F.lit(0).cast("bigint"))
    placed = texts.select("row", "id", F.posexplode(F.concat(pairs, end)).alias("position", "pair"))
    votes = (
        placed.join(F.broadcast(notice_pairs(docs.sparkSession)), "pair")
        .groupBy("row", "id", "notice", "n_pairs", "exact", "label", (F.col("position") - F.col("offset")).alias("start"))
        .agg(F.bit_or(F.expr("shiftleft(1L, offset)")).alias("found"))
    )
    along = Window.partitionBy("row", "notice").orderBy("start")
    found = F.when(F.col("exact"), F.col("found")).otherwise(F.bit_or("found").over(along.rangeBetween(0, SLACK)))
    needed = F.when(F.col("exact"), 1.0).otherwise(LEAST_COVERAGE)
    verified = votes.withColumn("coverage", F.bit_count(found) / F.col("n_pairs")).where(F.col("coverage") >= needed)
    apart = F.col("exact") | F.col("label").isNull() | (F.col("start") - F.lag("start").over(along) > SLACK)
    return (
        verified.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("row", "id", "notice", "label", "exact", "span")
        .agg(F.min_by("start", F.struct(-F.col("coverage"), "start")).alias("start"), F.max("coverage").alias("coverage"))
        .select("row", "id", "label", "exact", "start", "coverage")
    )


def _labels(among: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(among, F.col("label")))), ",")


def licence_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: licences named word for word and licence texts recognised.

    ``n_base`` counts the places of exact names, ``first_word`` and ``last_word``
    are the first and last such start (NULL without one), ``base_labels`` and
    ``labels`` list distinct labels (empty text without any) and ``score`` is the
    coverage of the best match. A missing text counts as empty; repeated rows are
    reported each; other columns are ignored.
    """
    exact, span = F.col("exact") & F.col("label").isNotNull(), F.col("label").isNotNull()
    return (
        licence_spans(docs, id_col=id_col, text_col=text_col)
        .groupBy("row", "id")
        .agg(
            F.max(F.when(~span, F.col("start"))).cast("bigint").alias("n_words"),
            F.count_if(exact).alias("n_base"),
            F.min(F.when(exact, F.col("start"))).cast("bigint").alias("first_word"),
            F.max(F.when(exact, F.col("start"))).cast("bigint").alias("last_word"),
            _labels(exact).alias("base_labels"),
            _labels(span).alias("labels"),
            F.coalesce(F.max(F.when(span, F.col("coverage"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
        .withColumnRenamed("id", id_col)
    )


def licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licence_report(read_shared(spark, data_dir, "documents"))
