"""Mix sources to target weights by a hash threshold per source.

Every document gets a fixed 60-bit hash. Word counts are summed by source and
leading hash bits, the bucket in which a source's word budget runs out is
refined by further bits, and a document is taken when its hash is below the
threshold found. The document at the threshold is taken up to the word with
which the budget is spent. No rows are sorted, and the same documents are taken
in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentgrid.operators.checks import materialize_table

HASH_BITS = 60
# Bits dropped at each level: 4,096 buckets a source at first, then 4,096 within the boundary bucket,
# and so on; the last level tells single hashes apart.
LEVELS = (48, 36, 24, 0)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_hash(doc_id: Column, text: Column) -> Column:
    """60-bit hash of id and text, so that rows without an id still spread."""
    return F.xxhash64(doc_id, text).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Word target of each source, from ``sizes`` (source, source_size).

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    the sum of all sizes. A target stops at ``most`` times the source's size;
    what is over goes to the others by weight. The shares that result are
    ``min(cap, level * weight)`` for one common level, found by walking the
    sources in the order in which they reach their caps.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    capped = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                      (turn % len(weights) + 1).cast("int")).cast("double"))
              .withColumn("cap", F.col("source_size") * F.lit(float(most)))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    walk = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = walk.rowsBetween(Window.unboundedPreceding, -1)
    after = walk.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    level = F.when(level <= F.col("full_at"), level)
    return (capped.withColumn("own_level", level)
            .withColumn("level", F.max("own_level").over(everything))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each of ``budgets`` (source, part) the hash ``threshold`` at which the words add up to ``part``.

    ``share`` is the part of the words at the threshold itself that belongs to it.
    """
    found = budgets.withColumns({"bucket": F.lit(0).cast("long"), "below": F.lit(0).cast("long")})
    width = HASH_BITS
    for shift in LEVELS:
        inside = sizes.alias("s").join(
            found.alias("b"), F.expr(f"s.source <=> b.source AND shiftright(s.hash, {width}) = b.bucket"))
        sums = (inside.groupBy("b.source", F.expr(f"shiftright(s.hash, {shift})").alias("bucket"))
                .agg(F.sum("s.size").alias("words"), F.first("b.part").alias("part"),
                     F.first("b.below").alias("start")))
        upto = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("upto", F.col("start") + F.sum("words").over(upto))
        reached = sums.filter((F.col("upto") >= F.col("part")) & (F.col("words") > 0))
        found = materialize_table(
            reached.groupBy("source").agg(F.min_by(F.struct("bucket", "part", "upto", "words"), "bucket").alias("r"))
            .select("source", "r.bucket", "r.part", (F.col("r.upto") - F.col("r.words")).alias("below"), "r.upto"),
            "mix_boundary")
        width = shift
    share = (F.col("part") - F.col("below")) / (F.col("upto") - F.col("below"))
    return found.select("source", F.col("bucket").alias("threshold"), share.alias("share"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Say how often each document is taken so that sources come near their target sizes.

    Adds to the columns of ``docs`` (doc_id, text, source and any others):
    ``size`` (words), ``source_size``, ``target`` (words wanted of its source),
    ``copies`` (whole ones taken, 0 to ``most``), ``part_words`` (words taken of
    one more copy, from its start) and ``taken`` (all words taken, repeats counted).
    Columns of those names are replaced. A source whose target exceeds its
    size is taken whole as often as fits, then in part. Rows that repeat both
    id and text share a hash and are taken alike. NULL texts have size 0;
    an empty table gives an empty result.
    """
    added = ("size", "source_size", "target", "copies", "part_words", "taken")
    docs = docs.drop(*added)
    sizes = materialize_table(
        docs.select("source", document_hash(F.col("doc_id"), F.col("text")).alias("hash"),
                    word_count(F.col("text")).alias("size")), "mix_sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize_table(
        source_targets(totals, weights, most)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0).cast("int"))
        .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")), "mix_targets")
    partly = targets.filter(F.col("part") > 0).select("source", "part")
    limits = _thresholds(sizes, partly)
    # All that is added for the time being is in one column whose name no other column has.
    own = unused_name(docs, "plan")
    plan = materialize_table(
        targets.alias("t").join(limits.alias("l"), F.expr("t.source <=> l.source"), "left")
        .select(F.struct("t.source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(-1)).alias("threshold"),
                         "share").alias(own)), "mix_plan")
    place, threshold = document_hash(F.col("doc_id"), F.col("text")), F.col(f"{own}.threshold")
    size, copies = word_count(F.col("text")), F.col(f"{own}.whole") + (place < threshold).cast("int")
    part_words = F.when(place == threshold, F.round(size * F.col(f"{own}.share"))).otherwise(0).cast("long")
    return (docs.join(plan, F.col("source").eqNullSafe(F.col(f"{own}.source")))
            .select(*[F.col(f"`{c}`") for c in docs.columns], size.alias("size"), F.col(f"{own}.source_size"),
                    F.col(f"{own}.target"), copies.alias("copies"), part_words.alias("part_words"),
                    (size * copies + part_words).alias("taken")))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its word number ``n``."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), F.lit(1), n), "")


def repeat_taken(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """One row for every copy that :func:`mix_sources` takes, with ``columns`` only.

    A copy taken in part has the text up to its last word taken, and its
    length in ``n_chars`` if there is such a column.
    """
    copy = unused_name(mixed, "copy")
    in_part = F.col(copy) > F.col("copies")
    text = F.when(in_part, first_words(F.col("text"), F.col("part_words").cast("int"))).otherwise(F.col("text"))
    number = F.col("copies") + (F.col("part_words") > 0).cast("int")
    rows = mixed.filter(number > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), number)))
    changed = {"text": text}
    if "n_chars" in columns:
        changed["n_chars"] = F.when(in_part, F.length(text)).otherwise(F.col("n_chars")).cast(mixed.schema["n_chars"].dataType)
    return rows.withColumns(changed).select(*[F.col(f"`{c}`") for c in columns])
