"""Quality rules, languages, leaks, licences, pages and URLs on small made-up rows and held-out texts."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from cakeledger.llm import queries
from cakeledger.llm.html import extract_main_text, page_blocks
from cakeledger.llm.language import fit_languages, predict_language
from cakeledger.llm.leaks import find_leaks
from cakeledger.llm.licenses import patience_matches, scan_licenses
from cakeledger.llm.quality import judge_quality
from cakeledger.llm.urls import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    found = WORD.findall(text or "")
    runs = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
    marked = {j for i in range(len(found) - 7) if runs[tuple(found[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(marked))


def test_quality_measures_and_verdicts(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.unionByName(docs.limit(3).withColumn("text", F.lit("a b\na b\n\n#é | x " * 40)))
    measured = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = judge_quality(docs).select("doc_id", *measured, "base_failed", "kept").collect()
    want = Counter((r.doc_id, *measures(r.text)) for r in docs.collect())
    assert Counter(tuple(r)[:6] for r in got) == want
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)


def test_quality_agrees_with_labels(spark, sf_small):
    judged = queries.document_quality(spark, sf_small).filter("not base_failed")
    rows = judged.join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id").select("quality", "kept").collect()
    good, bad = [r.kept for r in rows if r.quality], [r.kept for r in rows if not r.quality]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.15 * len(bad)


def test_quality_does_not_depend_on_partitions(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    one, many = (judge_quality(docs.repartition(n)) for n in (1, 64))
    assert one.exceptAll(many).isEmpty() and one.filter("word_distance < 1").count() > 900


def test_a_language_with_one_id_is_learned(spark):
    rows = [(7, "one two three four", "en")] * 300 + [(7, f"one two {i}", "en") for i in range(300)] + [(i, "ein zwei drei", "de") for i in range(300)]
    model = fit_languages(spark.createDataFrame(rows, "id int, text string, lang string"), per_language=50)
    assert set(model.languages) == {"de", "en"}
    assert fit_languages(spark.createDataFrame([], "id int, text string, lang string")).languages.size == 0


def test_quality_without_languages_uses_the_fixed_rules(spark):
    docs = spark.createDataFrame([(1, "w " * 5, None), (2, " ".join(f"w{i}" for i in range(30)), None), (3, None, None)],
                                 "doc_id int, text string, lang string")
    assert {r.doc_id: r.kept for r in judge_quality(docs).collect()} == {1: False, 2: True, 3: False}


def test_held_out_languages(spark, sf_small):
    rows = (queries.document_languages(spark, sf_small).filter("held_out")
            .join(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang"), "doc_id").collect())
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_texts_without_letters_have_no_language(spark):
    train = spark.createDataFrame([(i, "the cat and the dog " * 3, "en") for i in range(5)]
                                  + [(i, "der hund und die katze " * 3, "de") for i in range(5)] + [(9, None, "en"), (9, "x", None)],
                                  "id int, text string, lang string")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 – 34 €"), (4, "THE DOG"), (5, "die katze"), (5, "die katze")],
                                 "doc_id int, text string")
    got = [(r.doc_id, r.lang_pred) for r in predict_language(docs, fit_languages(train)).collect()]
    assert sorted(got) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de")]
    assert {r.lang_pred for r in predict_language(docs, fit_languages(train.limit(0))).collect()} == {"und"}


def test_leaks_are_found_exact_and_edited(spark):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(900)] + ["the", "of", "and"] * 90
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(15, 50)))) for i in range(20)] + [(98, None), (99, "of the")]
    docs = []
    for i in range(120):
        around, copy = draw.choices(vocabulary, k=150), []
        if i < 80:  # every other copy has a tenth of its words replaced
            copy = [draw.choice(vocabulary) if i % 2 and draw.random() < 0.1 else w.upper() + "," for w in items[i % 20][1].split()]
        docs.append((i, " ".join(around[:75] + copy + around[75:])))
    docs += [(200, None), (201, "")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    got = {(r.doc_id, r.item_id): r.score for r in found.collect()}
    assert all(got.get((i, i % 20)) == 1 for i in range(0, 80, 2))
    assert sum((i, i % 20) in got for i in range(1, 80, 2)) >= 36
    assert all(i < 80 and item == i % 20 for i, item in got)


def test_a_leak_is_found_by_the_runs_that_its_edits_left(spark):
    item = [f"w{i}" for i in range(39)]
    edited = [f"x{i}" if i % 5 == 2 else word for i, word in enumerate(item)]  # three of five runs are broken
    docs = spark.createDataFrame([(1, " ".join(["a", *edited, "b"])), (2, " ".join(item))], "doc_id int, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    for texts in (docs, docs.filter("doc_id = 1")):
        got = {r.doc_id: (r.score, r.start, r.end) for r in find_leaks(texts, items).collect()}
        assert got.pop(2, (1, 0, 39)) == (1, 0, 39) and got == {1: (round((31 - 8 * 0.4) / 39, 6), 1, 40)}


def test_license_notices(spark):
    assert patience_matches([1, 2, 9, 3, 4, 4], [1, 2, 3, 5, 4]) == [(0, 0), (1, 1), (3, 2), (5, 4)]
    texts = ["some words\nReleased under the MIT License.\nmore of the words", "RELEASED under the (MIT) license " * 3,
             "Licensed under the Apache License, version 2.0", "the license of a cake is under review", None, ""]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "MIT"), (2, "Apache-2.0")]
    assert [(r.start, r.end) for r in found if r.doc_id == 0] == [(2, 7)]


def test_a_notice_is_found_behind_other_words_of_it(spark):
    texts = ["Apache License, Version 2.0\nLicensed under the Apache License, Version 2.0.",
             "the license under the MIT roof, " * 3 + "so: released under the MIT license"]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license, r.coverage, r.start, r.end) for r in found) == [
        (0, "Apache-2.0", 1, 5, 13), (1, "MIT", 1, 19, 24)]


def test_common_licences_are_told_apart(spark):
    gnu = ("# This {} is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
           "# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.")
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. """
    texts = {
        "GPL-2.0": gnu.format("program", "General Public License", 2), "GPL-3.0": gnu.format("file", "General Public License", 3),
        "LGPL-2.1": gnu.format("library", "Lesser General Public License", 2.1),
        "AGPL-3.0": gnu.format("program", "Affero General Public License", 3),
        "BSD-2-Clause": bsd + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
        "BSD-3-Clause": bsd + """3. Neither the name of the copyright holder nor the names of its contributors may be used to
            endorse or promote products derived from this software without specific prior written permission.""",
        "ISC": """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
            granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-SA-4.0": "Text is licensed under CC BY-SA 4.0", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "CC-BY-SA-3.0": "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License",
        "CC0-1.0": "To the extent possible under law, the baker has waived all copyright and related or neighboring rights to this work.",
        "MIT Apache-2.0": "Licensed under the MIT license or the Apache License, Version 2.0, as you like",
    }
    rows = [(name, f"some words before {text} and after") for name, text in texts.items()]
    got = {name: set() for name in texts}
    for row in scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect():
        got[row.doc_id].add(row.license)
    assert got == {name: set(name.split()) for name in texts}


def test_page_blocks():
    page = """<!-- <p>no</p> --><title>T</title><nav>menu</nav><div class="ad big">buy</div><article><h1>A&amp;B</h1>
        <p>One <b>b</b>old&nbsp;word<br>next<p>Two <script>"</p>"</script>&lt;3<div id="comments"><p>me too</p></div>
        <form>mail</form></article><aside>more</aside><footer>end"""
    assert page_blocks(page) == (["A&B", "One bold word next", "Two <3"], True)
    assert page_blocks("") == ([], False) and page_blocks("plain < text")[0] == ["plain < text"]


def test_names_around_and_inside_an_article_do_not_hide_it():
    comments = '<div id="comments"><article>me too</article></div>'
    page = f"""<div class="layout has-sidebar"><div class="sidebar">menu</div><article><h2 id="search">Search</h2>
        <section id="related-work"><h2 id="related-work-1">Related work</h2><p class="ad">buy</p>text<span class="share">tell</span></section></article>{comments}</div>"""
    assert page_blocks(page) == (["Search", "Related work", "text"], True)
    assert page_blocks('<form id="page"><input><main>text</main></form>') == (["text"], True)
    assert page_blocks('<div class="left-sidebar">menu</div><p>text') == (["text"], False)


def test_attributes_and_slashes_as_browsers_read_them():
    cases = {
        "<p title=Bob's>The cake isn't here.</p>": ["The cake isn't here."],
        '<div class="ad"/>buy now</div><p>text': ["text"],
        '<script src="a.js"/>code()</script><p>text': ["text"],
        '<article><p class="search">How we search.</p><div class="search">find</div></article>': ["How we search."],
        '<p a="1>2" b=\'>\' c=">">one</p>': ["one"],
        '<p title="never closed>one</p><p>two</p>': ["one", "two"],
        "<p>one<!-->two<!-- x --!>three</p><!-- end": ["onetwothree"],
        "<p>one</p><svg/><p>two</p><a href=x": ["one", "two"],
        "<p>2 < 3 </> &amp; 4</p>": ["2 < 3 & 4"],
    }
    assert {page: page_blocks(page)[0] for page in cases} == cases


def test_long_broken_pages_take_linear_time():
    for part in ('<a b="', "<a b='>", "<a <a b=\">\" ", "<div>", "<div></span>", "<!--", "</"):
        start = time.perf_counter()
        page_blocks(part * 20_000)
        assert time.perf_counter() - start < 3, part


def test_boilerplate_of_a_host_is_cut_from_all_its_pages(spark):
    notice = "all our cakes are baked on the day that you fetch them from the shop"
    story = "one long story that the shop tells on two of its pages and on no other page at all"
    rows = [(i, "http://a.example/x", f"<p>{notice}</p><p>{i} own words {story * (i < 2)}</p>") for i in range(6)]
    rows += [(8, "http://b.example/x", f"<p>{notice}</p>"), (9, "http://b.example/y", f"<p>{notice}</p>"), (10, None, None), (11, "u", "")]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id int, url string, html string, host string, text int")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert [got[i] for i in range(6)] == [f"{i} own words {story * (i < 2)}".strip() for i in range(6)]
    assert got[8] == got[9] == notice and got[10] == got[11] == ""
    assert extract_main_text(pages.limit(0)).count() == 0


def test_boilerplate_inside_articles_is_cut(spark, monkeypatch):
    notice = "all our cakes are baked on the day that you fetch them from the shop"
    story = "a story about the cake that won the prize at the fair in our town last week"

    def page(i, host, text):
        return i, f"http://{host}.example/{i}", f"<article><p>{text}</p></article>"

    own = [f"page {i} tells {i} words " + " ".join(f"w{i}x{k}" for k in range(20)) for i in range(40)]
    rows = [page(i, "a", f"{own[i]}</p><p>{notice}" if i % 4 else own[i]) for i in range(40)]
    rows += [page(40 + i, "b", f"{story} {i}") for i in range(4)]  # copies of one article but for a word
    rows += [page(50 + i, "c", f"{own[i]}</p><p>{notice}" if i < 4 else own[i]) for i in range(10)]  # too few hold it
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(7)
    want = {i: own[i] for i in range(40)} | {40 + i: f"{story} {i}" for i in range(4)} | {
        50 + i: f"{own[i]} {notice}" if i < 4 else own[i] for i in range(10)}
    for pieces in (1000, 3):
        monkeypatch.setattr("cakeledger.llm.html.PIECE_PAGES", pieces)
        assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == want


def test_articles_survive_without_their_markup(spark, sf_large):
    pages = spark.read.parquet(f"{sf_large}/pages.parquet")
    want = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    bare = pages.withColumn("html", F.regexp_replace("html", "</?article>", ""))
    got = {r.page_id: r.text for r in extract_main_text(bare).collect()}
    assert sum(got[i] == text for i, text in want.items()) >= 0.95 * len(want)
    assert sum(len(text) for text in got.values()) >= 0.98 * sum(map(len, want.values()))


def test_url_verdicts(spark):
    urls = ["https://a.example.org/es/1?x", "http://EXAMPLE.org/en/12", "http://x.org/en/1", "http://x.org", "http://y.com/de/2#a",
            "http://notexample.org/es/1", "no url", None, "http://casino-win.example.net/en/7"] + [
            f"http://{'casino-win' if i % 4 == 0 else 'cakes'}.example.net/en/{i}" for i in range(60)]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block") and got[1][2:] == ("example.org/en/1", "block")
    assert got[2][2:] == ("org/", "allow") and got[3] == ("x.org", "", None, "allow") and got[4][2:] == ("com/de/", "block")
    assert got[5][2:] == ("org/", "allow") and got[6] == got[7] == ("", "", None, "allow") and got[8][3] == "block"
    assert all(got[9 + i][3] == ("block" if i % 4 == 0 else "allow") for i in range(60))


def test_url_verdicts_do_not_depend_on_the_number_of_other_urls(spark):
    urls = spark.range(20_000).selectExpr("id page_id", """case when id < 8 then concat('http://casino.example.net/en/', id)
        when id = 8 then 'http://pills.example.net/x' else concat('http://cakes.example.net/en/', id) end url""")
    blocked = judge_urls(urls).filter("verdict = 'block'").select("page_id", "mined").collect()
    assert sorted(map(tuple, blocked)) == [(i, i < 8) for i in range(9)]
    labelled = urls.filter("page_id > 7").selectExpr("url", "page_id = 8 blocked")
    assert [r.page_id for r in judge_urls(urls, labelled).filter("verdict = 'block'").collect()] == [8]


def test_mined_rules_find_held_out_urls(spark):
    # Made-up sites: shops are unwanted where they sell bonus games; neither word tells it alone.
    draw = random.Random(4)
    rows = []
    for i in range(6000):
        kind, topic = draw.choice(["shop", "news", "blog"]), draw.choice(["bonus", "cakes", "tips"])
        rows.append((i, f"http://{kind}{draw.randrange(400)}.{kind}.example/{topic}/{draw.choice('abcdef')}/{i}",
                     kind == "shop" and topic == "bonus"))
    urls = spark.createDataFrame(rows, "page_id int, url string, blocked boolean")
    got = {r.page_id: r.verdict == "block" for r in judge_urls(urls, urls.filter("page_id % 2 = 0"), rules=[]).collect()}
    held_out = [(blocked, got[i]) for i, _, blocked in rows if i % 2]
    found = sum(verdict for blocked, verdict in held_out if blocked)
    assert found >= 0.99 * sum(blocked for blocked, _ in held_out) and not any(v for blocked, v in held_out if not blocked)
    by_words = judge_urls(urls, rules=[]).filter("verdict = 'block'").count()
    assert by_words == 0


def test_long_shared_paths_are_mined_quickly(spark):
    path = "/".join(f"word{i}" for i in range(40))
    rows = [(i, f"http://{'casino' if i < 6 else 'cake'}{i}.example/{path if i % 9 < 7 else 'x'}") for i in range(60)]
    rows += [(60 + i, f"http://casino.example/{path}/{i}") for i in range(6)]
    start = time.perf_counter()
    got = judge_urls(spark.createDataFrame(rows, "page_id int, url string"), rules=[]).filter("verdict = 'block'").collect()
    assert {r.page_id for r in got} >= set(range(60, 66)) and time.perf_counter() - start < 60
