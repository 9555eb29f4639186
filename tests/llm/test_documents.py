"""Document operators against brute-force versions, round trips and odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailyard.llm.html_text import page_texts, visible_text
from mailyard.llm.licenses import BASE, license_notices
from mailyard.llm.mixing import mixed, word_count
from mailyard.llm.near_copies import least_agreement, near_copies, sketch, sketch_forest
from mailyard.llm.packing import best_fit, dominating_sets, packed
from mailyard.llm.passages import repeated_passages, without_repeats
from mailyard.llm.shards import shard_of
from mailyard.llm.toxicity import fit_grammar, is_held_out, score_texts
from mailyard.llm.words import mix, shingle_hashes, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng, n):
    return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "ne", "sa"]) for _ in range(rng.randint(2, 5))) for _ in range(n))


def _frame(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [_prose(rng, rng.choice([3, 40, 150, 400])) for _ in range(40)]
    near = []
    for t in base[:20]:
        for share in (0.02, 0.06, 0.1):
            near.append(" ".join("zz" if rng.random() < share else w for w in t.split()))
    return [*base, *near, base[3], base[3], None, "", "   ", "one", "ONE", "a" * 5000, _prose(rng, 9000)]


def test_near_copies_match_brute_force(spark, texts):
    found = {r.doc_id: r for r in near_copies(_frame(spark, texts), block=8).collect()}
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_passages_have_exact_borders(spark):
    rng = random.Random(2)
    shared = _prose(rng, 80)
    edited = shared.split()
    edited[40] = "changed"
    docs = [f"{_prose(rng, 100)} {shared} {_prose(rng, 30)}", _prose(rng, 200), f"{_prose(rng, 10)} {' '.join(edited)} {_prose(rng, 60)}",
            f"{_prose(rng, 7)} {' '.join(shared.split()[:30])} {_prose(rng, 50)}", None, "", "short"]
    frame = _frame(spark, docs)
    assert [tuple(r) for r in repeated_passages(frame).collect()] == [(2, 10, 90, 0)]
    left = {r.doc_id: r.text for r in without_repeats(frame).collect()}
    words = docs[2].split()
    assert left.pop(2).split() == words[:10] + words[90:]
    assert left == {i: t for i, t in enumerate(docs) if i != 2}


def _named(name, n):
    return [f"{name}{i}" for i in range(n)]


def test_passages_go_on_after_each_new_sentence(spark):
    shared = _named("s", 500)
    later = [*shared[:100], *_named("x", 12), *shared[100:400], *_named("y", 12), *shared[400:]]
    docs = [" ".join(shared), " ".join(later)]
    found = sorted(tuple(r) for r in repeated_passages(_frame(spark, docs)).collect())
    assert found == [(1, 0, 100, 0), (1, 112, 412, 0), (1, 424, 524, 0)]


def test_later_passages_and_runs_of_one_word_are_found(spark):
    long, short, run = _named("l", 500), _named("s", 60), ["again"] * 300
    docs = [[*long, *_named("a", 200), *short, *_named("b", 30)], [*long, *_named("c", 200), *short, *_named("d", 30)],
            [*_named("e", 80), *run, *_named("f", 80), *run]]
    docs.append(docs[2])
    found = sorted(tuple(r) for r in repeated_passages(_frame(spark, [" ".join(d) for d in docs])).collect())
    assert found == [(1, 0, 500, 0), (1, 700, 760, 0), (3, 0, 760, 2)]


def test_passages_of_common_lines_are_found(spark):
    # With these words no short seed lies across two lines.
    lines = [_named(f"line17{i}", 19) for i in "abc"]
    docs = [[*_named(f"a{i}x", 40), *line, *_named(f"b{i}x", 40)] for i, line in enumerate(lines)]
    whole = [w for line in lines for w in line]
    docs += [[*_named("c", 30), *whole, *_named("d", 30)], [*_named("e", 20), *whole, *_named("f", 20)]]
    found = [tuple(r) for r in repeated_passages(_frame(spark, [" ".join(d) for d in docs])).collect()]
    assert found == [(4, 20, 77, 3)]


def test_passages_lie_in_one_earlier_document(spark):
    a, b, c = _named("a", 35), _named("b", 35), _named("c", 60)
    docs = [[*_named("x", 40), *a, *_named("y", 40)], [*_named("v", 40), *b, *_named("w", 40)], [*_named("p", 9), *a, *b, *_named("q", 9)],
            c, [*a, *c, *b]]
    found = [tuple(r) for r in repeated_passages(_frame(spark, [" ".join(d) for d in docs])).collect()]
    assert found == [(4, 35, 95, 3)]


def test_documents_of_one_template_form_no_cluster(spark):
    rng = random.Random(9)
    template = _prose(rng, 200).split()
    texts = [" ".join([*template, *(f"own{i}x{k}" for k in range(190))]) for i in range(700)]
    texts += [texts[3].replace("own3x7 ", "new "), texts[3].replace("own3x90 ", "new ")]
    found = near_copies(_frame(spark, texts)).where("doc_id <> component_id").collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(700, 3), (701, 3)}
    values, bounds = shingle_hashes(*word_hashes(texts), 2)
    sketches = mix(sketch(values, bounds, 192)).astype(np.uint8)
    src, dst = sketch_forest(sketches, np.zeros(len(texts)), False, least_agreement(80, 192))
    assert {frozenset(e) for e in zip(src, dst, strict=True)} == {frozenset((3, 700)), frozenset((3, 701))}


def test_packing_is_gapless_and_close_to_the_least(spark, texts):
    from tokenizers import Tokenizer

    texts = [*texts, "a <|endoftext|> b", "<|endoftext|><|endoftext|>\n  <|endoftext"]

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packed(_frame(spark, texts), capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows["offset"] + rows["length"]
    assert (ends.groupby(rows["sequence_id"]).shift(fill_value=0) == rows["offset"]).all() and ends.max() <= 256
    for doc, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*model.encode(texts[doc] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert own["length"].sum() == len(ids)
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    assert rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / 256 + 1


def test_dominating_sets_keep_the_least_number_of_sequences():
    counts = np.zeros(11, dtype=np.int64)
    for length in (6, 4, 6, 4, 5, 5, 9, 1, 3, 3, 3, 10):
        counts[length] += 1
    assert sum(times for times, _ in [*dominating_sets(counts, 10), *best_fit(counts, 10)]) == 6


def test_shards_hold_equal_bytes(spark):
    rng = random.Random(8)
    docs = [_prose(rng, rng.randint(1, 60)) for _ in range(1500)] + ["the same text"] * 700 + [None]
    rows = shard_of(_frame(spark, docs), shards=7).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == len(docs) and len(sizes) == 7 and sizes.max() < 1.03 * sizes.min()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))


def test_equal_texts_share_a_shard(spark):
    rng = random.Random(11)
    groups = [_prose(rng, rng.randint(5, 60)) for _ in range(900)]
    docs = [t for i, t in enumerate(groups) for _ in range(1 + i % 4)]
    rng.shuffle(docs)
    rows = shard_of(_frame(spark, docs), shards=6).toPandas()
    assert (rows.groupby("text_crc32")["shard"].nunique() == 1).all() and rows["shard"].nunique() == 6
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() < 1.05 * sizes.min()


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    docs = _frame(spark, [_prose(rng, rng.randint(1, 30)) for _ in range(2000)] + [None, ""])
    rows = mixed(docs).withColumn("size", word_count(F.col("text"))).toPandas()
    total = rows["size"].sum()
    assert rows["copies"].between(0, 3).all() and len(rows) == 2002
    for _, own in rows.groupby("source", dropna=False):
        assert abs((own["size"] * own["copies"]).sum() - own["target"].iat[0]) <= 30
    assert abs(rows.drop_duplicates("source")["target"].sum() - total) < 1e-6 * total


def test_mix_of_many_sources_needs_no_broadcast(spark, monkeypatch):
    docs = _frame(spark, ["a b c"] * 900 + ["d e"] * 100)
    want = sorted(tuple(r) for r in mixed(docs).select("doc_id", "target", "copies").collect())
    monkeypatch.setattr("mailyard.llm.mixing.BROADCAST_SOURCES", 1)
    assert sorted(tuple(r) for r in mixed(docs).select("doc_id", "target", "copies").collect()) == want


def test_license_places_match_brute_force(spark):
    docs = ["Released under the MIT License.", "under the mit license under the MIT-license, cc by nc", "summit license", None, "", " .. ",
            "GNU General Public License, version 3 licensed", "Licensed under the Apache License, Version 2.0, also BSD 3-Clause License"]
    rows = {r.doc_id: r for r in license_notices(_frame(spark, docs)).collect()}
    for i, text in enumerate(docs):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        starts = [k for phrase, _ in BASE for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(starts), min(starts, default=None), max(starts, default=None))
    assert rows[7].labels == "apache-2,bsd-3-clause" and rows[6].labels == "gpl-3" and rows[2].labels == ""


def test_short_license_names_and_license_texts(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted. Redistributions in binary form must reproduce it."
    wanted = {
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2", "Licensed under the GPL v3": "gpl-3", "GNU GPLv3": "gpl-3", "LGPL-2.1": "lgpl-2-1",
        "MPL-2.0": "mpl-2", "Dual licensed under the MIT and GPL licenses": "gpl,mit", bsd: "bsd-2-clause", f"{bsd} Neither the name of": "bsd-3-clause",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this": "mit", "a sample of people": "",
        "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3": "lgpl-3"}
    rows = license_notices(_frame(spark, list(wanted))).collect()
    assert {list(wanted)[r.doc_id]: r.labels for r in rows} == wanted


def test_full_names_expressions_and_denied_licenses(spark):
    wanted = {
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "gpl-3", "Eclipse Public License - v 2.0": "epl-2",
        "Licensed under the Apache License.": "apache", "Licensed under the Apache License, Version 2.0": "apache-2",
        "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2,mit",
        "SPDX-License-Identifier: (MIT AND BSD-3-Clause) OR GPL-2.0-only WITH Classpath-exception-2.0": "bsd-3-clause,gpl-2,mit",
        "Software mit License Key kaufen": "", "This work is not licensed under the GPL": "", "They took artistic license with the story": "",
        "It is not released under the terms of the GNU GPL v3 but licensed under the MIT license.": "mit",
        "It is not available under the MIT license.": "mit"}
    rows = license_notices(_frame(spark, list(wanted))).collect()
    assert {list(wanted)[r.doc_id]: r.labels for r in rows} == wanted


def test_toxicity_learns_without_held_out_rows(spark):
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(900):
        words = _prose(rng, 60).split()
        if i % 4 == 0:
            words[rng.randint(0, 50)] = "grumbel" + rng.choice(["", "ish", "er"])
            words[rng.randint(0, 50)] = "snorfy"
        docs.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    frame, marks = _frame(spark, [*docs, None, ""]), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = score_texts(frame, fit_grammar(frame, marks)).where(is_held_out(F.col("doc_id")) | F.col("text").isNull()).collect()
    assert all(r.predicted == int(r.text is not None and r.doc_id < 900 and r.doc_id % 4 == 0) for r in scored)


def test_visible_text_keeps_layout(spark):
    page = ('<title>no</title><p>a<p>b <b>bold</b><ul><li>x<li>y<ol><li>one</ol></ul><table><tr><th>Name<th>N<tr><td>long name<td>1</table>'
            '<div style="display:none">no</div><script>var t="</p>";</script>end&amp;<br>z')
    assert visible_text(page) == "a\n\nb bold\n\n- x\n- y\n  1. one\n\nName       N\nlong name  1\n\nend&\nz"
    assert [r.text for r in page_texts(spark.createDataFrame([(1, None), (2, "")], "page_id long, html string")).collect()] == ["", ""]


def test_preformatted_lines_and_cells_stay_apart():
    assert visible_text("a<pre>\nline1\n<span>line2</span>\n\n  line3\n</pre>b") == "a\n\nline1\nline2\n\n  line3\n\nb"
    assert visible_text("<div><table><tr><td>one</div></p><td>two</span></td><tr><td>3<td>4</table></div>") == "one  two\n3    4"
    assert visible_text("<p>a<b><i><u><s><em><q><small>b<div>c</div>") == "a" + "b\n\nc"


@pytest.mark.parametrize("rest", ["<p>text", "text", "<img src=a>text", "</head>text", "<body>text"])
def test_head_ends_without_its_end_tag(rest):
    assert visible_text(f"<html><head><meta charset=utf-8>\n<title>T</title>\n<style>p {{}}</style>{rest}") == "text"


@pytest.mark.parametrize("work", [near_copies, repeated_passages, without_repeats, packed, shard_of, mixed, license_notices])
def test_empty_tables_and_null_rows(spark, work):
    assert work(spark.createDataFrame([], SCHEMA)).count() == 0
    nulls = spark.createDataFrame([(None, None, None, None, None)] * 2, SCHEMA).withColumn("size", F.lit(1)).withColumn("node", F.lit(2))
    assert work(nulls).count() == (0 if work is repeated_passages else 2)
