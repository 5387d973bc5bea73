"""Text-corpus operators against plain recomputation, on small rows made up here."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentgrid.llm import shingle_join, vector_join
from talentgrid.llm.chat import chat_digests, format_chats, formatted_text, read_turns
from talentgrid.llm.html_text import extract_text, page_text
from talentgrid.llm.languages import identify_languages
from talentgrid.llm.licenses import NOTICES, scan_licenses
from talentgrid.llm.mixing import mix_sources, repeat_taken
from talentgrid.llm.packing import CAPACITY, cut, pack_documents
from talentgrid.llm.quality_model import drop_bad, score_quality
from talentgrid.llm.quality_rules import apply_rules
from talentgrid.llm.shingle_join import drop_near_duplicates, near_duplicates, similar_pairs
from talentgrid.llm.vector_join import near_vectors

DOCS = "doc_id long, text string, lang string, source string, size string"
WORDS = {"en": "the of and river house green walking under seven stone".split(),
         "de": "der und nicht straße grün haus sieben stein unter fließt".split()}


def sentence(rng, lang="en", n=60):
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(40)) * (rng.random() < 0.3) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, missing, empty, odd, long and repeated texts, and a column whose name clashes with a result's."""
    rng = random.Random(5)
    rows = [(i, sentence(rng, "de" if i % 3 else "en"), "de" if i % 3 else "en", f"s{i % 4}", "x") for i in range(60)]
    text = rows[0][1]
    rows += [(60, None, None, None, None), (61, "", "en", "s1", "x"), (62, " \t\n", None, "s1", "x"),
             (63, "12 34 !!", "en", None, "x"), (64, text, "en", "s0", "x"), (65, text.upper(), "en", "s0", "x"),
             (66, text + " one more", "en", "s0", "x"), (67, sentence(rng, n=9000), "en", "s2", "x"),
             (None, text, "en", "s3", "x"), (68, "MIT License and mit-license; GNU General Public License", "en", "s3", "x"),
             (68, "MIT License and mit-license; GNU General Public License", "en", "s3", "x")]
    return spark.createDataFrame(rows, DOCS).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def n_words(text):
    return len(re.findall(r"[^ \t-\r]+", text or ""))


def test_html_layout():
    page = ("<title>no</title><h1>A  <i>b</i></h1><p>one<br>two &amp; 3<p hidden>gone<ul><li>x<li>y<ol start=3><li>z</ol></ul>"
            "<table><tr><th>Name<th>N<tr><td>Apple<td>3</table><div style='display:none'><div>gone</div></div>"
            "<pre> a\n  b</pre>end<script>if (a<b) '</p>'</script>")
    assert page_text(page) == ("A b\n\none\ntwo & 3\n\n- x\n- y\n  3. z\n\nName   N\nApple  3\n\n a\n  b\n\nend")


def test_html_hidden_inline_elements_end_at_their_own_tag():
    assert page_text("<p>x <span hidden>a<span>b<span>c</span></span>d</span>y <b>z</b>") == "x y z"
    assert page_text("<i style='display:none'>a<b>b</b><i>c</i>d</i><i>e</i> f") == "e f"
    assert page_text("<a hidden>a<a>b</a> c <option hidden>d<option>e") == "b c\ne"


def test_html_text_of_drawings():
    chart = ("<p>Go <svg><title>no</title><path d='M0'/></svg>on<div><svg> <defs><text>no</text></defs><g><text>Jan<tspan> 5</tspan></text>"
             "<text x=1>Feb</text><text visibility=hidden>no</text></g><g display=none><text>no</text></g>"
             "<foreignObject><p>note</p></foreignObject></svg>after</div><svg hidden><text>no</text></svg>")
    assert page_text(chart) == "Go on\n\nJan 5\nFeb\n\nnote\n\nafter"


def test_html_cells_after_long_words_stay_in_their_column():
    long = "long_" * 12
    lines = page_text(f"<table><tr><td>a<td>b<td>c<tr><td>{long}<td>d<td>e<tr><td>f<td>{long}<td>g</table>").split("\n")
    assert [line.strip() for line in lines if "long" in line] == [long.strip(), "f" + " " * 41 + long.strip()]
    assert {line.index(x) for line in lines for x in "bd" if x in line} == {42}
    assert {line.index(x) for line in lines for x in "ce" if x in line} == {84}
    assert lines[-1] == " " * 84 + "g"


def test_html_cells_over_several_columns_and_rows():
    table = ("<table><tr><th rowspan=2>Year</th><th colspan=2>Sales</th><th>Note</th></tr><tr><td>north<td>south<td>n</tr>"
             "<tr><td>2001<td>1<td>2<td>x</tr></table>")
    assert page_text(table).split("\n") == ["Year  Sales         Note",
                                            "      north  south  n",
                                            "2001  1      2      x"]
    assert page_text("<table><tr><td rowspan=0>a<td>b</tr><tr><td>c</tr><tr><td>d<td colspan=x>e</table>").split("\n") == [
        "a  b", "   c", "   d  e"]


def test_html_long_cells_are_wrapped_in_their_column():
    long = "word " * 30
    lines = page_text(f"<table><tr><td>{long}<td>side<tr><td>a<td>{long}</table>").split("\n")
    assert lines[0].endswith("  side") and max(map(len, lines[:-1])) < 50
    assert lines[-1] == "a".ljust(lines[0].index("side")) + long.strip()
    assert sum(line.count("word") for line in lines) == 60


def test_html_wide_spans_take_little_space():
    page = "<table>" + "<tr><td rowspan=9999 colspan=1000>a<td colspan=1000>b" * 2000 + "</table>"
    text = page_text(page)
    assert text.count("a") == text.count("b") == 2000


def test_html_visibility_options_and_dialogs():
    assert page_text("<p style='visibility:hidden'>a<b style='visibility: visible'>b</b>c</p>d") == "b\n\nd"
    assert page_text("<ul style='visibility:hidden'><li>a<li style='visibility:visible'>b</ul>") == "- b"
    assert page_text("<div style='display:none'>a<b style='visibility:visible'>b</b></div>c") == "c"
    assert page_text("<p>pick <select><option>x<option>y</select></p>").split() == ["pick", "x", "y"]
    assert page_text("<dialog>a</dialog><dialog open>b</dialog>") == "b"


def test_html_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<div>" * 5000 + "deep", "x"), (4, "</p></li>a<td>b", None)],
                                  "page_id int, html string, text string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: "", 2: "", 3: "deep", 4: "a\nb"}


def test_cut_lengths_fill_sequences():
    for length in range(1, CAPACITY):
        assert sum(cut(length)) == length and min(cut(length)) > 0


def test_packing_round_trip(spark, docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path).collect()
    sequences, texts = defaultdict(list), Counter()
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    padding = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= CAPACITY
        padding += 0 if end & (end - 1) == 0 else CAPACITY - end
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    assert padding < 0.05 * sum(map(len, want.values()))
    for doc_id, ids in want.items():
        own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        copies = 2 if doc_id == 68 else 1
        texts = b"".join(b for _, b in own)
        assert len(texts) == 4 * copies * len(ids)
        if copies == 1:
            assert np.frombuffer(texts, "<u4").tolist() == ids
    assert pack_documents(nothing, path).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's control strings, escapes and missing values.
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|x|>", "<\\\\|", "", None, "plain\n<", "é %0A"]
    turns = [(i, k, role, said[(i + k) % len(said)]) for i in range(7)
             for k, role in enumerate(["user", "assistant", "user", "assistant"])]
    turns += [(8, 0, "assistant", "first"), (9, 0, None, "x"), (9, 0, "a\nb<%", "y"), (None, 1, "user", "z")]
    chats = format_chats(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    read = {r.conv_id: r for r in chats.select("conv_id", "valid", read_turns(formatted_text(chats.segments)).alias("t")).collect()}
    digests = {r.conv_id: r for r in chat_digests(chats).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted(((k, role or "", text or "") for i, k, role, text in turns if i == conv))
        assert [tuple(t) for t in read[conv].t] == [(role, text) for _, role, text in own]
        trained = "".join(text for _, role, text in own if role == "assistant")
        assert digests[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
        assert digests[conv].loss_chars == len(trained)
        assert read[conv].valid == (conv in range(7))


def test_license_places(docs, nothing):
    rows = scan_licenses(docs).collect()
    assert len(rows) == docs.count()
    found = [r for r in rows if r.doc_id == 68]
    assert len(found) == 2 and all((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
                                   == (9, 3, 0, 6, "gpl,mit") for r in found)
    assert all(r.n_base == 0 and r.first_word is None and r.labels == "" for r in rows if r.doc_id in (60, 61, 63))
    assert scan_licenses(nothing).count() == 0


def test_license_notice_with_a_changed_word(spark):
    text = "x Permission is hereby granted, free of any charge, to any person obtaining a copy y"
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "mit" and row.base_labels == "" and 0.8 < row.score < 1


def test_license_notice_with_a_replaced_or_missing_word(spark):
    rows, want = [], {}
    for notice in (n for n in NOTICES if n.key):
        words = notice.words.split()
        for k, word in enumerate(words):
            for other in ([], ["changed"]):
                want[len(rows)] = notice.label if notice.key != word else ""
                rows.append((len(rows), " ".join(["x", *words[:k], *other, *words[k + 1:], "y"])))
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), phrases=()).collect()
    assert {r.doc_id: r.labels for r in got} == want


def test_license_words_far_apart_are_no_notice(spark):
    rows = []
    for i, notice in enumerate(n for n in NOTICES if n.key):
        words = notice.words.split()
        rows.append((i, " ".join(w + " filler filler" * (k % 2) for k, w in enumerate(words))))
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), phrases=()).collect()
    assert [r.labels for r in got] == [""] * len(rows)


def test_similar_license_notices_stay_apart(spark):
    texts = {"licensed under CC BY-NC 4.0": "cc-by-nc", "licensed under CC BY-SA 4.0": "cc-by-sa", "licensed under CC BY 4.0": "cc-by",
             "Creative Commons Attribution-NonCommercial 4.0": "", "subject to the terms of the Eclipse Public License": "",
             "Licensed under the Educational Community License, Version 2.0": "",
             "you can redistribute it and/or modify it under the terms of the Eclipse Public License": ""}
    got = scan_licenses(spark.createDataFrame(list(texts.items()), "text string, doc_id string").select("text", F.col("text").alias("doc_id")))
    assert {r.doc_id: r.labels for r in got.collect()} == texts


def test_similar_pairs_match_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(40):
        base, sets = rng.integers(0, 1 << 60, 80).astype(np.uint64), []
        for _ in range(int(rng.integers(2, 50))):
            own, changed = base.copy(), int(rng.integers(0, 12))
            own[rng.integers(0, 80, changed)] = rng.integers(0, 1 << 60, changed).astype(np.uint64)
            sets.append(np.unique(own[:int(rng.integers(1, 81)) if rng.random() < 0.3 else 80]))
        want = {(i, j) for j in range(len(sets)) for i in range(j)
                if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))}
        a, b = similar_pairs(sets, 85)
        assert {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist(), strict=True)} == want


def brute_components(rows, words, percent):
    sets = []
    for doc_id, text in rows:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        sets.append((doc_id, {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()))
    root = {i: i for i in range(len(sets))}
    for _ in sets:
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {doc_id: (len(s), root[i]) for i, (doc_id, s) in enumerate(sets)}


def test_near_duplicates_match_brute_force(spark, nothing):
    rng = random.Random(1)
    rows, base = [], sentence(rng, n=150).split()
    for i in range(60):
        words = list(base) if i % 2 else sentence(rng, n=rng.choice([1, 2, 5, 80])).split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        rows.append((i, " ".join(words)))
    rows += [(60, None), (61, ""), (62, rows[1][1].upper()), (63, "two words"), (64, "Two  words")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 4, 85).collect()}
    assert got == brute_components(rows, 4, 85)
    assert near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("block", [2, 5])
def test_large_groups_of_near_copies_match_brute_force(spark, monkeypatch, block):
    """Groups of many blocks: copies of one text, and texts that drift apart step by step, so links form long chains."""
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    monkeypatch.setattr(shingle_join, "REPRESENTATIVES", 2)
    rng = random.Random(11)
    copied, drifting = (sentence(rng, n=120).split() for _ in range(2))
    texts = []
    for i in range(40):
        copy = list(copied)
        copy[rng.randrange(120)] = f"new{i}"
        drifting = list(drifting)
        for _ in range(rng.choice([1, 1, 2, 5])):
            drifting[rng.randrange(120)] = f"other{rng.random()}"
        texts += [" ".join(copy), " ".join(drifting)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 4, 85).collect()
    want = brute_components(rows, 4, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert len({root for _, root in want.values()}) > 2


def test_one_of_each_group_stays(docs):
    kept = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert 0 in kept and not {64, 65, 66} & set(kept) and kept.count(68) == 1 and {60, 61, 62, 67} <= set(kept)


def test_texts_under_one_id_are_judged_each_by_itself(spark):
    rng = random.Random(6)
    a, b, c = (sentence(rng, n=80) for _ in range(3))
    rows = [(1, a), (5, a + " more"), (5, b), (7, b + " more"), (8, c), (8, c.upper()), (9, ""), (9, None), (9, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, (r.text or "").lower()) for r in kept) == [(1, a), (5, b), (8, c.lower()), (9, ""), (9, "")]


def test_quality_model_separates_made_up_classes(spark, docs, nothing):
    rng = random.Random(2)
    rows = [(i, sentence(rng) if i % 2 else " ".join(["WOW!!", "$$$ buy"] * 40)) for i in range(120)] + [(500, None)]
    own = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(1, None)], "doc_id long, quality int")
    scores = score_quality(own, labels).collect()
    assert all(r.predicted == r.doc_id % 2 for r in scores if r.held_out and r.doc_id < 500)
    assert {r.doc_id for r in drop_bad(own, labels).collect()} - {500} == set(range(1, 120, 2))
    assert score_quality(nothing, labels).count() == 0
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_rules_and_statistics(docs, nothing):
    rows = apply_rules(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.n_words == n_words(r.text) and r.word_chars == len(re.sub(r"[ \t-\r]", "", r.text or "")) for r in rows)
    assert all(not r.kept for r in rows if r.n_words < 50) and any(r.kept for r in rows)
    assert apply_rules(nothing).count() == 0


def test_repeated_words_and_lines(spark):
    row = apply_rules(spark.createDataFrame([("a b c d\na b c\n\n\na b c x #|",)], "text string")).first()
    assert (row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (9, 0, 2)


@pytest.mark.parametrize(("block", "tile"), [(vector_join.BLOCK, vector_join.TILE), (8, 2)])
def test_vector_links_match_brute_force(spark, monkeypatch, block, tile):
    monkeypatch.setattr(vector_join, "BLOCK", block)
    monkeypatch.setattr(vector_join, "TILE", tile)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(6, 16))
    rows = [(i, [float(np.float32(x)) for x in base[i % 6] + rng.normal(size=16) * rng.choice([0.1, 0.4])]) for i in range(150)]
    rows += [(200, rows[0][1]), (201, rows[0][1]), (202, None), (203, [0.0] * 16), (204, [float("nan")] * 16), (205, []),
             (206, [None] + [1.0] * 15)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
           near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)).collect()}
    x = np.array([v for _, v in rows[:152]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    ids, root = np.array([i for i, _ in rows[:152]]), np.arange(152)
    for _ in range(152):
        root = np.array([root[near[i]].min() for i in range(152)])
    for i in range(152):
        assert got[ids[i]] == (near[i].sum() - 1, ids[root[i]], root[i] == i)
    assert all(got[i] == (0, i, True) for i in range(202, 207))


def plain_targets(sizes, most=3):
    """Shares by weight of all words; what is over ``most`` times a source goes to the others, again and again."""
    weight = {s: 1 + k % 3 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, rest = {}, dict(sizes)
    while rest:
        left = sum(sizes.values()) - sum(full.values())
        share = {s: left * weight[s] / sum(weight[t] for t in rest) for s in rest}
        over = [s for s in rest if share[s] > most * sizes[s]]
        if not over:
            return full | share
        full |= {s: most * rest.pop(s) for s in over}
    return full


def test_mix_reaches_targets(docs, nothing):
    mixed = mix_sources(docs)
    rows = mixed.collect()
    total, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == n_words(r.text) and 0 <= r.taken <= 3 * r["size"]
        total[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == pytest.approx(plain_targets(total))
    # Rows that repeat the document at the threshold are rounded one by one.
    assert all(abs(taken[s] - target[s]) <= 2 for s in total)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))
    copies = repeat_taken(mixed, ["text", "source"]).collect()
    assert Counter({s: sum(n_words(r.text) for r in copies if r.source == s) for s in total}) == taken
    assert mix_sources(nothing).count() == 0


def test_mix_takes_part_of_a_single_document(spark):
    text = "  one\ttwo\n" + "three  " * 98
    docs = spark.createDataFrame([(1, text, "a", len(text)), (2, text.upper(), "b", len(text))],
                                 "doc_id long, text string, source string, n_chars int")
    mixed = mix_sources(docs)
    assert {r.source: r.taken for r in mixed.collect()} == {"a": 67, "b": 133}
    copies = repeat_taken(mixed, docs.columns)
    assert copies.schema == docs.schema
    got = sorted(copies.collect())
    assert [(r.source, n_words(r.text)) for r in got] == [("a", 67), ("b", 33), ("b", 100)]
    assert all(text.lower().startswith(r.text.lower()) and r.n_chars == len(r.text) for r in got)


def test_languages(docs, nothing):
    rows = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(rows[i].lang_pred == ("de" if i % 3 else "en") for i in range(60))
    assert all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (60, 61, 62, 63))
    assert identify_languages(nothing).count() == 0
