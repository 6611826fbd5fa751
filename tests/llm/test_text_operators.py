"""Line removal, benchmark items, languages, page texts and the two classifiers."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from sentiscope.llm.decontamination import find_benchmark_items, without_benchmark_items
from sentiscope.llm.language import fit_language_model, identify_languages
from sentiscope.llm.line_dedup import PerfectHash, drop_repeated_lines
from sentiscope.llm.main_text import extract_main_text, main_text
from sentiscope.llm.quality import fit_quality_model, score_quality
from sentiscope.llm.stages import sampled, without_ids
from sentiscope.llm.toxicity import fit_toxicity_model, score_toxicity

DOCS = "doc_id long, text string, score string"


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.unique(np.random.default_rng(0).integers(1, 2**63, 5000)).astype(np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_lines_stay_in_the_first_document_only(spark):
    long = "A line of some length"
    rows = [(5, f"{long}\nown line of five", "x"), (2, f" {long.upper()} \nshort\n{long}", None), (9, f"short\n{long}\t\n", None), (3, None, None), (4, "", None), (None, long, None)]
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.score) for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {
        5: ("own line of five", 2, 1, "x"),
        2: (rows[1][1], 3, 0, None),
        9: ("short\n", 3, 1, None),
        3: ("", 1, 0, None),
        4: ("", 1, 0, None),
        None: (long, 1, 0, None),
    }
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_finds_items_with_changed_case_and_one_changed_word(spark):
    random.seed(5)
    words = [f"é{k}" for k in range(400)]
    item = random.choices(words, k=60)
    near = [*item[:30], "other", *item[31:]]
    text = lambda *parts: " ".join(w for part in parts for w in part)
    rows = [
        (1, text(random.choices(words, k=300), item, random.choices(words, k=50)).upper(), None),
        (2, text(random.choices(words, k=20), near), None),
        (3, text(item[:30], random.choices(words, k=40)), None),
        (4, None, None),
        (5, "too short", None),
    ]
    items = spark.createDataFrame([(8, text(item) + "."), (9, None), (10, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in find_benchmark_items(docs, items).collect()}
    assert set(found) == {1, 2}
    assert (found[1].similarity, found[1].first_word, found[1].n_words, found[1].item_id) == (1.0, 300, 60, 8)
    assert found[2].similarity == 51 / 61
    assert {r.doc_id for r in without_benchmark_items(docs, items).collect()} == {3, 4, 5}
    assert find_benchmark_items(docs, items.limit(0)).count() == 0


def test_finds_all_items_with_changed_words_at_the_end(spark):
    random.seed(7)
    some = lambda k: [f"w{random.randrange(10**6)}" for _ in range(k)]
    items = [some(59) for _ in range(400)]
    docs = [(k, " ".join([*item[:-6], *some(26)]), None) for k, item in enumerate(items)]
    items = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(docs, DOCS), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(400)]


def test_languages_and_spans(spark):
    english, french = "the house and the garden with some trees ", "la maison et le jardin avec quelques arbres "
    russian = "дом и сад с деревьями "
    rows = [(k, t * 5, lang) for k, (t, lang) in enumerate([(english, "en"), (french, "fr"), (russian, "ru")] * 5)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(1, english, None), (2, french * 3 + english, None), (3, "сад", None), (4, None, None), (5, "12 !", None), (6, "中文", None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(tests, DOCS), model).collect()}
    assert [found[k].lang_pred for k in range(1, 6)] == ["en", "fr", "ru", "und", "und"]
    assert found[6].lang_pred in ("en", "fr", "ru")
    assert [s.lang for s in found[2].spans] == ["fr", "en"]
    start, length = found[2].spans[1][:2]
    assert tests[1][1][start : start + length] == english.strip()


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "the house and the garden", None), (2, "дом", None), (3, "12 !", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 2]


def test_page_texts(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Site</header><nav><a>menu</a></nav>"
        '<div class="cookie-notice">We use cookies</div><article><h1>Head &amp; more</h1><p>A <b>b</b>old\n<br>line<div class=ad>buy</div>'
        '<p>x</p><section id="comments"><p>me too</p></section></article><aside>else</aside><form>mail</form><footer>end'
    )
    rows = [(1, page, "x"), (2, None, None), (3, "", None), (4, "<nav>menu</nav>", None), (5, "<p>one</p><p>two", None)]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert found == {1: ("Head & more\nA bold line\nx", 25), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: ("one\ntwo", 7)}


def test_pages_without_article_elements_lose_what_surrounds_the_text():
    long = "A sentence of the article with quite a few words in it. " * 4
    text = ["Title", "By Jane", long.strip(), "one", "two", "three", "four", long.strip(), "They left."]
    story = f"<h1>Title</h1><p>By Jane</p><p>{long}</p><ul><li>one<li>two<li>three<li>four</ul><p>{long}</p><p>They left.</p>"
    before, after = ("Home", "News", "We use cookies on this site."), ("Copyright 2020 Example. All rights reserved.", "Terms")
    for tag in ("div", "p"):
        around = ["".join(f"<{tag}>{x}</{tag}>" for x in part) for part in (before, after)]
        assert main_text(f"<body>{around[0]}<div>{story}</div>{around[1]}</body>").split("\n") == text
    assert main_text(f"<p><a>{long}</a></p>") == ""


def test_articles_stay_whole_whatever_surrounds_them():
    long = "A sentence of the article with quite a few words in it. " * 4
    assert main_text(f'<div class="content no-sidebar"><article><p>{long}</p></article></div>') == long.strip()
    assert main_text(f'<div id="with-sidebar"><p>{long}</p><div class="menu">Home</div></div>') == long.strip()
    parts = f"<article><p>{long}</p></article><div>Buy now</div><article><p>The end.</p></article>"
    assert main_text(parts) == f"{long.strip()}\nThe end."


def test_article_elements_are_only_a_hint():
    long = "A sentence of the article with quite a few words in it. " * 4
    page = "<nav><a>Home</a></nav><{0}><h1>Title</h1><p>{1}</p><p>{1}</p><p>Short.</p><p>The end.</p></{0}><footer>Terms</footer>"
    text = "\n".join(["Title", long.strip(), long.strip(), "Short.", "The end."])
    assert main_text(page.format("article", long)) == main_text(page.format("div", long)) == text
    story = f"<div><p>{long * 2}</p><p>{long * 2}</p></div>"
    assert main_text(f"<article><a>Read this too</a></article><div>Buy now</div>{story}").split("\n") == ["Read this too", *[(long * 2).strip()] * 2]


def test_unclosed_markup_takes_no_longer_than_other_text():
    start = time.perf_counter()
    for part in ("<a ", "<!--", "<p class='", "<div>", "</i><i>"):
        main_text("<p>text</p>" + part * (200_000 // len(part)))
    assert time.perf_counter() - start < 10


def test_classifiers_tell_held_out_texts_apart(spark):
    # Made-up texts: "vile" marks the toxic ones, runs of symbols the bad ones.
    random.seed(1)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    text = lambda mark="": " ".join(random.choices(words, k=60) + [mark])
    toxic = spark.createDataFrame([(text("vile"),) for _ in range(80)], "text string")
    mixed = spark.createDataFrame([(text("vile" if k % 10 == 0 else ""),) for k in range(600)], "text string")
    new = [(k, text("Vile!" if k % 2 else ""), None) for k in range(40)] + [(98, None, None), (99, "", "x")]
    docs = spark.createDataFrame(new, DOCS)
    found = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity_model(toxic, mixed, prior=0.1)).collect()}
    assert all((found[k] >= 0.7) == bool(k % 2) for k in range(40)) and found[98] == found[99] < 0.7

    rows = [(text() if k % 2 else text().replace(" ", "%% "), k % 2) for k in range(400)]
    model = fit_quality_model(spark.createDataFrame(rows, "text string, quality int"))
    docs = spark.createDataFrame([(1, text(), None), (2, text().replace(" ", "%% "), None), (3, None, None)], DOCS)
    found = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert found[1] > 0.9 and found[2] < 0.1 and 0 <= found[3] <= 1


def test_toxicity_without_telling_words_scores_the_prior(spark):
    same = spark.createDataFrame([("plain words",)] * 6 + [(None,), ("",)], "text string")
    docs = spark.createDataFrame([(1, "plain words"), (2, None)], "doc_id long, text string")
    assert [round(r.score, 6) for r in score_toxicity(docs, fit_toxicity_model(same, same, prior=0.2)).collect()] == [0.2, 0.2]


def test_samples_are_bounded_although_one_text_is_copied(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("one text").alias("text"))
    assert 800 < sampled(rows, 1000).count() < 1200 and 800 < sampled(rows.select("text"), 1000).count() < 1200
    assert sampled(rows, 20_000).count() == 20_000


def test_more_languages_than_a_byte_holds(spark):
    # Made-up languages, each with letters of its own.
    rows = [(f"l{k:03}", " ".join([chr(0x4E00 + 3 * k) + chr(0x4E01 + 3 * k) + chr(0x4E02 + 3 * k)] * 20)) for k in range(300)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = identify_languages(docs, fit_language_model(docs)).collect()
    assert [r.lang_pred for r in found] == [r.lang for r in found]


def test_texts_stay_in_place_when_documents_are_left_out(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, None), (None, "d")], "doc_id long, text string")
    ids = spark.createDataFrame([(2,), (2,), (None,)], "doc_id long")
    for most in (1_000_000, 0):
        assert {tuple(r) for r in without_ids(docs, ids, most).collect()} == {(1, "a"), (3, None), (None, "d")}
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    plan = without_benchmark_items(docs, items)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
