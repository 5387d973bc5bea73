"""Find licence notices in documents by diagonal voting.

Hashes of all word pairs of a document are joined to the word pairs of known
notices. A pair at word p that matches position q of a notice votes for the
diagonal p - q. Inserted or missing words move the rest of a notice to a
neighbouring diagonal, so each diagonal is merged with those up to SLACK further
on into one span, which is thereby hardly longer than the notice. A span counts
when enough of the notice's words are found in it, with one that tells the
notice from similar ones. A changed
second or last but one word leaves the outermost word without a pair, so that
word is also paired with the one after next.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """Words of a notice and the label it stands for.

    Other words may be changed or missing where one word of ``key`` is found;
    without a key all word pairs are needed, and in an exact one in a row.
    """

    label: str
    words: str
    exact: bool = False
    key: str = ""


PHRASES = (
    Notice("mit", "mit license", exact=True),
    Notice("apache", "apache license", exact=True),
    Notice("gpl", "general public license", exact=True),
)
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy",
           key="permission person"),
    Notice("mit", "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software", key="substantial portions"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted", key="distribute fee"),
    Notice("apache", "licensed under the apache license version 2 0", key="apache"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
           key="gnu general"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           key="redistribution binary"),
    Notice("bsd", "the names of its contributors may be used to endorse or promote products derived from this software",
           key="contributors endorse"),
    Notice("mpl", "subject to the terms of the mozilla public license", key="mozilla"),
    Notice("cc-by", "licensed under cc by 4 0"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0"),
    Notice("cc-by", "creative commons attribution 4 0"),
    Notice("unlicense", "free and unencumbered software released into the public domain",
           key="unencumbered domain"),
    Notice("all-rights-reserved", "all rights reserved"),
)
# Words by which a span may be longer or shorter than its notice.
SLACK = 2
MIN_COVERAGE = 0.85


def _positions(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """Word pairs of the notices, and one row of empty words that every document matches once.

    ``covers`` are the places of both words. Pairs around a changed word have
    no ``q``; they stand in a text side by side (gap 1) if the word between is
    missing, or apart (gap 2) if it is replaced.
    """
    rows = [(-1, None, True, False, 0, 0, 0, [], False, 1, "", "")]
    for i, n in enumerate(notices):
        words, key = n.words.split(), set(n.key.split())
        pairs = [(q, q, q + 1, 1) for q in range(len(words) - 1)]
        if key:
            pairs += [(None, at, at + 2, gap) for at in (0, len(words) - 3) for gap in (1, 2)]
        rows += [(i, n.label, n.exact, bool(key), len(words), q, a, [a, b], bool(key & {words[a], words[b]}), gap,
                  words[a], words[b]) for q, a, b, gap in pairs]
    table = spark.createDataFrame(rows, "notice int, label string, exact boolean, has_key boolean, n_notice int, q int, "
                                        "at int, covers array<int>, is_key boolean, gap int, first string, second string")
    return table.withColumn("pair", F.xxhash64("first", "second"))


def scan_licenses(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES,
                  notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence labels of every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_words, n_base, first_word and last_word (number of
    places of ``phrases`` and the smallest and largest word at which one
    starts), base_labels (theirs), labels (with those of ``notices``) and
    score (the largest part of a notice's word pairs that was found). Labels are distinct,
    sorted and comma-joined. Without words or matches the counts are 0, the
    labels empty and the positions NULL; repeated rows stay repeated.
    """
    spark = docs.sparkSession
    table = _positions(spark, phrases + notices)
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0))
                        .alias("words"))

    def pair(first, second, at, gap=1):
        return F.struct(F.xxhash64(first, second).alias("pair"), first.alias("first"), second.alias("second"),
                        F.lit(gap).alias("gap"), at.alias("p"))

    def word(i):
        return F.get("words", i)

    own_row = F.array(pair(F.lit(""), F.lit(""), F.size("words")))
    pairs = F.transform("words", lambda w, i: pair(w, word(i + 1), i))
    around = [n.words.split() for n in notices if n.key]
    firsts, seconds = ({w[k] for w in around for k in ends} for ends in ((0, -3), (2, -1)))
    places = F.filter(F.sequence(F.lit(0), F.size("words")), lambda i: word(i).isin(firsts) & word(i + 2).isin(seconds))
    apart_pairs = F.transform(places, lambda i: pair(word(i), word(i + 2), i, gap=2))
    votes = (words.select("doc_id", "row", F.explode(F.concat(own_row, pairs, apart_pairs)).alias("w"))
             .select("doc_id", "row", "w.*")
             .join(F.broadcast(table), ["pair", "first", "second", "gap"])
             .groupBy("row", "doc_id", "notice", "label", "exact", "has_key", "n_notice",
                      (F.col("p") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("q").alias("found"), F.flatten(F.collect_set("covers")).alias("covers"),
                  F.max("is_key").alias("is_key"), F.min("p").alias("p")))

    onward = Window.partitionBy("row", "notice").orderBy("diagonal").rangeBetween(0, SLACK)

    def in_span(places):
        return F.when(F.col("exact"), F.size(places)).otherwise(
            F.size(F.array_distinct(F.flatten(F.collect_list(places).over(onward)))))

    spans = votes.select("row", "doc_id", "notice", "label", "has_key", "n_notice", "p", in_span("found").alias("found"),
                         in_span("covers").alias("covers"), F.max("is_key").over(onward).alias("is_key"))
    part = F.col("found") / (F.col("n_notice") - 1)
    enough = F.when(F.col("has_key"), F.col("is_key") & (F.col("covers") / F.col("n_notice") >= MIN_COVERAGE)).otherwise(part == 1)
    is_base = (F.col("notice") >= 0) & (F.col("notice") < len(phrases)) & (part == 1)
    is_notice = (F.col("notice") >= len(phrases)) & enough

    def labels(which):
        return F.concat_ws(",", F.array_sort(F.collect_set(F.when(which, F.col("label")))))

    return (spans.groupBy("row", "doc_id")
            .agg(F.max(F.when(F.col("notice") == -1, F.col("p"))).cast("long").alias("n_words"),
                 F.count_if(is_base).alias("n_base"),
                 F.min(F.when(is_base, F.col("p"))).cast("long").alias("first_word"),
                 F.max(F.when(is_base, F.col("p"))).cast("long").alias("last_word"),
                 labels(is_base).alias("base_labels"), labels(is_base | is_notice).alias("labels"),
                 F.coalesce(F.max(F.when(F.col("notice") >= 0, part)), F.lit(0.0)).alias("score"))
            .drop("row"))
