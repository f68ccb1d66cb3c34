import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldsurvey.llm import main_text, near_duplicates, neighbours, quality, toxicity, url_rules, warc
from fieldsurvey.llm.sharing import share_package


@pytest.fixture(scope="module", autouse=True)
def shared(spark):
    share_package(spark)


def words(n, seed, letters="abcdefgh"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(3, 8))) for _ in range(n))


def test_toxic_pairs_are_learned_and_clean_texts_left_alone(spark):
    # Made-up labels: two words are only toxic together, which single weights cannot express.
    rows = []
    for i in range(1200):
        both = ("grumble" if i % 4 in (1, 3) else "", "neighbour" if i % 4 in (2, 3) else "")
        rows.append((i, f"{words(30, i)} {both[0]} {both[1]}", int(i % 4 == 3)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id < 900"), min_evidence=15)
    held = toxicity.score_texts(table.where("doc_id >= 900"), model).join(table, "doc_id").toPandas()
    assert ((held["score"] >= 0.5) == (held["toxic"] == 1)).mean() > 0.95
    assert toxicity.train(table, table.where("toxic = 0")).score("grumble neighbour") < 0.5
    assert 0 <= model.score(None) == model.score("") <= 1


def test_quality_counts_and_outliers(spark):
    rows = [(i, words(80, i), "en", None) for i in range(150)]
    # Made-up junk: symbols on every word, short, repetitive, missing.
    rows += [(900, words(80, 1).replace(" ", "### "), "en", None), (901, "a b", "en", None), (902, "one two three " * 40, "en", None), (903, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = {r["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    assert [i for i, r in judged.items() if not r["kept"]] and {i for i, r in judged.items() if not r["kept"]} == {900, 901, 902, 903}
    assert judged[902]["n_repeat_words"] == 120 and judged[903]["n_words"] == 0
    one = spark.createDataFrame([(1, "x y z q x y z\nl #\nl #\n \n \n", None, None)], docs.schema)
    count = quality.text_counts(one).first()
    assert (count["n_words"], count["word_chars"], count["n_symbols"], count["n_dup_lines"], count["n_repeat_words"]) == (11, 11, 2, 1, 6)
    assert quality.judge_documents(docs.where("false")).count() == 0


def test_junk_that_fills_much_of_a_group_is_rejected(spark):
    # Made-up junk: two of five documents are menus with a bar after every word.
    rows = [(i, words(80, i).replace(" ", "|| ") if i % 5 < 2 else words(80, i), "en", None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality.judge_documents(docs).where("kept").collect()} == {i for i in range(400) if i % 5 >= 2}


def test_text_with_a_bar_on_nearly_half_of_its_words_is_rejected(spark):
    # Made-up junk: one menu among clean documents.
    rows = [(i, words(80, i), "en", None) for i in range(150)] + [(900, words(80, 900).replace(" ", "| ", 36), "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in quality.judge_documents(docs).where("not kept").collect()] == [900]


def test_near_duplicates_are_linked_without_losing_any(spark):
    base = words(200, 1).split()
    changed = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in (20, 90, 150)]
    texts = [" ".join(base), *changed, " ".join(base).upper(), words(200, 2), "a b", "A  b", None, " ", words(200, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_duplicates(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8, 10: 10}
    assert near_duplicates.group_duplicates(docs.where("false")).count() == 0


def test_signing_holds_few_texts_at_a_time():
    texts = pa.record_batch([pa.array(range(2_000)), pa.array([words(200, i) for i in range(2_000)])], names=["doc_id", "text"])
    tracemalloc.start()
    signed = sum(part.num_rows for part in near_duplicates._sign(iter([texts])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert signed == 2_000
    assert peak < 30e6  # 400,000 word runs at once take more than 60 MB


def test_near_duplicates_are_found_among_thousands_of_form_letters(spark):
    # Made-up letters: all are 0.74 similar, and each of the last hundred is 0.81 similar to one other.
    form = words(86, 4)
    own = lambda i, part, n: " ".join(f"{part}{i}x{j}" for j in range(n))
    letters = [f"{form} {own(i, 'a', 4)} {own(i, 'b', 10)}" for i in range(4000)]
    letters += [f"{form} {own(i, 'a', 4)} {own(i, 'c', 10)}" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_duplicates(docs).collect()}
    assert groups == {i: i if i < 4000 else i - 4000 for i in range(4100)}


def test_nearest_vectors(spark):
    draw = random.Random(0)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [0.0] * 6), (303, [float("nan")] * 6), (304, [None] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.search(table, F.col("vec_id") % 20 == 0, k=5).toPandas()
    usable = {r["vec_id"]: r["embedding"] for r in table.collect() if r["vec_id"] <= 300}
    assert set(found["query_id"]) == {i for i in usable if i % 20 == 0}
    hits = 0
    for query, own in found.groupby("query_id"):
        score = {i: sum(x * y for x, y in zip(v, usable[query])) for i, v in usable.items() if i != query}
        best = sorted(score, key=lambda i: (-score[i], i))[:5]
        hits += len(set(best) & set(own["vec_id"]))
        assert own.sort_values("rank")["score"].is_monotonic_decreasing
    assert hits / len(found) >= 0.9


def test_nearest_of_equal_vectors_and_of_none(spark):
    table = spark.createDataFrame([(i, [1.0, 0.0]) for i in range(6)], "vec_id long, embedding array<float>")
    found = neighbours.search(table, F.col("vec_id") == 1, k=3).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 0, 1.0), (2, 2, 1.0), (3, 3, 1.0)]
    assert neighbours.search(table.where("false"), F.col("vec_id") == 1).collect() == []


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", b"same"), (2, None, b"same"), (3, "http://c/", b""), (4, "x", None), (5, "y", b"\r\n\r\nWARC/1.1\r\n")]
    table = spark.createDataFrame(pages, "record long, url string, payload binary")
    written = warc.write_archives(warc.mark_revisits(table), str(tmp_path))
    read = {int(r["record_id"].split(":")[-1]): r for r in warc.read_archives(warc.normalise_archives(written)).collect()}
    assert {i: (r["record_type"], r["refers_to"], r["payload_bytes"]) for i, r in read.items()} == {
        1: ("response", None, 4), 2: ("revisit", "urn:record:1", 4), 3: ("response", None, 0), 4: ("revisit", "urn:record:3", 0), 5: ("response", None, 14),
    }
    assert bytes(read[5]["payload"]) == pages[4][2] and read[2]["payload_digest"] == read[1]["payload_digest"]


def test_main_text_leaves_out_what_surrounds_the_article():
    page = (
        "<html><head><title>T</title><script>var t='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>Title &amp; more</h1><p>One<br>two <b>three</b><p>Short.</p><div class=comments><p>First!</p></div></article><aside>Other</aside><footer>(c)</footer>"
    )
    assert main_text.main_text(page) == "Title & more\n\nOne two three\n\nShort."
    assert main_text.main_text(None) == main_text.main_text("<p>") == ""


def test_main_text_is_found_on_pages_of_all_kinds():
    long, short = words(60, 1), words(25, 2)
    wrappers = ("page header-fixed", "content no-sidebar", "nav-open", "with-menu", "header", "")
    for name in wrappers:
        assert main_text.main_text(f"<nav><a>Home</a></nav><div class='{name}'><article><p>{long}</p><p>{short}</p></article></div>") == f"{long}\n\n{short}"
    for page in (f"<p>{long}</p>", long, f"<html><body>{long}"):
        assert main_text.main_text(page) == long
    assert main_text.main_text(f"<h1>On words</h1><p>{long}</p><p>{short}</p>") == f"On words\n\n{long}\n\n{short}"
    # Comments and teasers are often articles themselves.
    beside = f"<div class=comments><article>{short}</article></div><aside><article>{short}</article></aside><div id=site-footer>{short}</div>"
    assert main_text.main_text(f"<main><p>{long}</p></main>{beside}") == long


def test_main_text_takes_linear_time_on_unclosed_tags():
    for tags in ("<b>" * 100_000 + "</i>" * 100_000, "<div>" * 50_000 + "</section>" * 50_000, "<i><div>" + "<b>" * 100_000 + "</i>" * 100_000):
        assert main_text.main_text(tags + f"<article><p>{words(60, 1)}</p></article>") == words(60, 1)


def test_ids_beside_missing_and_repeated_ones_stay_as_they_are(spark):
    large = 2**53 + 1
    docs = spark.createDataFrame([(None, words(60, 1), "u"), (large, words(60, 2), "u"), (large, None, "u")], "doc_id long, text string, url string").coalesce(1)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["doc_id"] for r in toxicity.score_texts(docs, model).collect()] == [None, large, large]
    pages = docs.select(F.col("doc_id").alias("page_id"), "url", F.col("text").alias("html"))
    assert [r["page_id"] for r in main_text.extract_main_text(pages).collect()] == [None, large, large]
    assert toxicity.score_texts(docs.where("false"), model).count() == main_text.extract_main_text(pages.where("false")).count() == 0


def test_main_text_survives_unclosed_hidden_tags():
    article = f"<article><p>{words(60, 1)}</p></article>"
    starts = ("<head><title>T</title><body>", "<head><meta charset=x>", "<div><button>Menu</div>", "<p><svg><path d=x></p>", "<body><button>Menu", "<div><noscript>Old</div>")
    assert [main_text.main_text(start + article) for start in starts] == [words(60, 1)] * len(starts)


def test_urls_follow_the_longest_rule_and_else_what_was_mined(spark):
    rules = [("com", "/", "allow"), ("bad.com", "/", "block"), ("www.bad.com", "/ok/", "allow")]
    urls = [*[f"http://S{i}.bad.com/casino/{i}" for i in range(30)], *[f"http://h{i}.com/news/{i}?q=/casino" for i in range(30)]]
    urls += ["https://www.bad.com/ok/1", "http://x.org/casino/7", "http://x.org/news/7", None, "bad.com/casino", "http://notbad.com#x"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(table, rules, min_support=0.05).collect()}
    assert found[0] == ("s0.bad.com", "/casino/0", "bad.com/", "block") and found[60][2:] == ("www.bad.com/ok/", "allow")
    assert found[61][2:] == (None, "block") and found[62][2:] == (None, "allow")
    assert found[63] == found[64] == ("", "", None, "allow") and found[65] == ("notbad.com", "", None, "allow")
    assert url_rules.judge_urls(table.where("false"), rules).count() == 0


def test_few_long_urls_are_mined_quickly(spark):
    long = "/".join(f"part{chr(97 + i)}" for i in range(26))
    rows = [(i, f"http://{host}.com/{long}") for i, host in enumerate(["a", "b", "bad", "bad", "a"] * 4)] + [(99, f"http://x.org/{long}")]
    table = spark.createDataFrame(rows, "page_id long, url string")
    found = url_rules.judge_urls(table, [("com", "/", "allow"), ("bad.com", "/", "block")]).collect()
    assert [r["verdict"] for r in found if r["page_id"] in (2, 99)] == ["block", "allow"]
    assert url_rules.judge_urls(table.where("page_id < 4"), [("com", "/", "allow")]).count() == 4
