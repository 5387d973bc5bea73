"""The whole pipeline, and odd names and bytes in its tables, on rows made up here."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from talentgrid.llm.languages import identify_languages
from talentgrid.llm.letter_merges import byte_letters
from talentgrid.llm.mixing import mix_sources, repeat_taken
from talentgrid.llm.packing import pack_documents
from talentgrid.llm.queries import word_tokenizer_path


def test_pipeline_keeps_one_good_text_of_each_group(spark, tmp_path):
    rng = random.Random(8)
    words = [a + b for a in ("stone", "river", "green", "under", "walk") for b in ("er", "ing", "ly", "s", "ed", "")]
    good = [" ".join(rng.choice(words) for _ in range(rng.randrange(80, 200))) for _ in range(60)]
    bad = ["## $$ buy " * 60 for _ in range(30)]
    texts = good + good[:20] + bad + [None, ""]
    docs = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 80), 0) for i in range(len(docs))], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert found <= set(range(60)) and len(found) > 30
    for r in pieces.select("length", F.length("ids").alias("size")).collect():
        assert r.size == 4 * r.length


def test_mixing_with_columns_named_like_its_own(spark):
    names = ["doc_id", "text", "source", "whole", "_source", "_threshold", "plan", "copy", "_copy"]
    docs = spark.createDataFrame([(i, "a b c", f"s{i % 3}", *"uvwxyz") for i in range(30)], names)
    mixed = mix_sources(docs)
    assert mixed.count() == 30 and mixed.columns[:len(names)] == names
    copies = repeat_taken(mixed, names)
    assert copies.columns == names and copies.select("plan", "copy", "_copy").distinct().count() == 1
    assert copies.count() == mixed.agg(F.sum(F.col("copies") + (F.col("part_words") > 0).cast("int"))).first()[0]


def test_texts_that_are_not_valid_utf8(spark):
    docs = spark.sql("SELECT id AS doc_id, CAST(unhex('FF41C328') AS string) AS text, 'en' AS lang FROM range(3)")
    assert pack_documents(docs, word_tokenizer_path()).agg(F.sum("length")).first()[0] >= 3
    assert identify_languages(docs).count() == 3


def test_every_byte_has_its_own_letter():
    letters = byte_letters()
    assert len(set(letters)) == 256 and letters[65] == "A" and letters[32] == "Ġ"
