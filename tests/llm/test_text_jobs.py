"""Text jobs against plain Python over the same rows. All texts are made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken

from envseries.llm import (benchmark_leaks, byte_bpe, codepoints, html_text, language_id, license_scan, line_dedup,
                           quality_model, quality_rules)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANKS = " \t\n\v\f\r"


def documents(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet")).toPandas()


def lowered(text):
    return (text or "").encode().lower().decode()


def test_encoding_equals_the_public_library():
    own = byte_bpe.codec(byte_bpe.ranks_path())
    public = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    random.seed(1)
    texts = ["", "'s", "it's we'll x'reabc 're", "\n's", "a  b", "a   ", "x" * 3000, "日本語 テスト", "12 3½ ²", "\x85a \x1c"]
    texts += ["".join(random.choice("aslrevdtm'' \n\t1!é　") for _ in range(random.randrange(12))) for _ in range(5000)]
    for a, b in codepoints.chunks(texts, 5000):
        ids, ends, _ = own.encode(texts[a:b])
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [public.encode_ordinary(t) for t in texts[a:b]]
        assert own.decode(ids)[0].tobytes() == "".join(texts[a:b]).encode()


def test_encoded_texts_decode_to_themselves(spark):
    texts = ["two words", None, "", "naïve 漢字"]
    path = byte_bpe.ranks_path()
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(byte_bpe.encoded("text", path).alias("x"))
    assert [r[0] for r in rows.select(byte_bpe.decoded("x.ids", path)).collect()] == ["two words", "", "", "naïve 漢字"]


def test_round_trip_digests(spark, odd):
    texts = dict(documents(spark, odd)[["doc_id", "text"]].itertuples(index=False))
    for row in byte_bpe.round_trip_digests(spark, odd).collect():
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()


def test_common_lines_go(spark, odd):
    docs = documents(spark, odd)
    key = lambda line: lowered(line.strip(BLANKS))
    held = collections.defaultdict(set)
    for doc_id, text in zip(docs.doc_id, docs.text):
        for line in (text or "").split("\n"):
            held[key(line)].add(doc_id)
    found = {r["doc_id"]: tuple(r)[1:] for r in line_dedup.document_lines(spark, odd).collect()}
    for doc_id, text in zip(docs.doc_id, docs.text):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(held[key(line)]) < 10]
        assert found[doc_id] == (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_common_lines_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "A\n\n b \nc", 1), (2, "a\nB", 2), (None, "a", 3), (None, None, 4), (2, "a\nB", 5)],
                                 "doc_id long, text string, keep int")
    found = {r["doc"]["keep"]: tuple(r["kept"]) for r in line_dedup.without_common_lines(docs, 1, 2).collect()}
    assert found == {1: ("\nc", 4, 2), 2: ("", 2, 2), 3: ("", 1, 1), 4: ("", 1, 0), 5: ("", 2, 2)}
    assert line_dedup.without_common_lines(docs.limit(0)).count() == 0


def test_plain_quality_counts(spark, odd):
    docs = documents(spark, odd).drop_duplicates("doc_id").set_index("doc_id").text
    for row in quality_rules.document_quality(spark, odd).collect():
        text = docs[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                   len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and row["kept"])


def test_tokenizer_bands_reject_encoded_data():
    random.seed(3)
    prose = "The weather was fine and the children played in the garden until the evening bell called them home again. "
    noise = " ".join("".join(random.choice("0Zq#x$9^~") for _ in range(20)) for _ in range(60))
    texts = [" ".join(f"{prose} It was day {i}." for i in range(4)), noise]
    rows = quality_rules.measured(texts, byte_bpe.ranks_path()).assign(n_repeat_words=0, n_words=100)
    assert quality_rules.verdicts(rows, ["en", None], quality_rules.BANDS)["kept"].tolist() == [True, False]


QUESTION = "Anna buys 12 kg of apples for 30 dollars and then Anna sells 12 kg of them the next day, so how much does Anna gain?"


@pytest.mark.parametrize("text,leaks,changed", [
    ("Please answer: " + QUESTION, True, False),
    ("PLEASE ANSWER: " + QUESTION.upper(), True, False), ("please answer: " + QUESTION.lower(), True, False),
    ("Now " + QUESTION.replace("Anna", "Berta").replace("12", "17"), True, True),
    (QUESTION.replace("12 kg of them", "99 kg of them").replace("then Anna", "then Carl").replace("does Anna", "does Dora"), False, None),
    ("A text about apples and nothing else that anybody could ask about.", False, None), ("", False, None), (None, False, None)])
def test_benchmark_leaks(spark, text, leaks, changed):
    benchmark = spark.createDataFrame([(4, QUESTION), (5, "too short"), (6, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, text), (None, text)], "doc_id long, text string")
    found = benchmark_leaks.leaks(docs, benchmark).collect()
    assert [(r["item_id"], r["changed"]) for r in found] == [(4, changed)] * (2 if leaks else 0)
    assert benchmark_leaks.clean_documents(docs, benchmark).count() == (0 if leaks else 2)


def test_plain_license_names(spark, odd):
    names = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    docs = dict(documents(spark, odd)[["doc_id", "text"]].itertuples(index=False))
    for row in license_scan.document_licenses(spark, odd).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(docs[row["doc_id"]]))
        places = [(i, label) for name, label in names.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
        starts = [i for i, _ in places]
        assert tuple(row)[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                                   ",".join(sorted({label for _, label in places})))


def test_license_notices(spark):
    texts = ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
             "Licensed under CC BY-NC 4.0.", "license", None, "bacKup MİT license"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = docs.select(license_scan.notices(docs["text"], license_scan.document_frequencies(docs))[0]["found"]["label"])
    assert [r[0] for r in found.collect()] == [["bsd"], ["cc-by-nc"], [], [], []]


def test_main_text_of_a_page():
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">Cookies!</div>
      <nav><a>x</a></nav><article><h1>Title &amp; more</h1><p>One <b>bold</b>, two<br>three.<p>Second &lt;p&gt;
      <script>var a="</p>"</script><ul><li>a<li>b</ul><form>f</form></article><section id="comments"><p>Nice!</section><footer>f"""
    assert html_text.main_text(page, set()).split("\n") == ["Title & more", "One bold, two three.", "Second <p>", "a", "b"]
    assert html_text.main_text(None, set()) == html_text.main_text("<", set())[1:] == ""


@pytest.mark.parametrize("page,text", [
    ('<body><a class="skip-nav">Skip</a><article><p>Story</article>', "Story"),
    ('<p>A <span class="ad">x</span> B</p>', "A B"),
    ('<p>A <span class="ad">x <span>y</span> z</span> B</p>', "A B")])
def test_hidden_inline_elements_end(page, text):
    assert html_text.main_text(page, set()) == text


@pytest.mark.parametrize("page,text", [
    ('<div class="content-sidebar-wrap"><article><p>Story</article><p>x</div>', "Story"),
    ('<p>Menu and more</p><main class="search-page"><p>Story</main>', "Story"),
    ('<main><h1>T</h1><div class="has-sidebar"><article>One</article><article>Two</article></div></main>', "T\nOne\nTwo"),
    ('<main><p>A long story</main><div id="comments"><article>Nice!</article></div>', "A long story"),
    ('<p>A long story</p><aside><article>Teaser</article></aside>', "A long story"),
    ('<article><div class="entry-content no-sidebar"><p>Story</div></article>', "Story"),
    ('<div id="page" class="has-sidebar"><p>Story</div>', "Story"),
    ('<article><section id="related-work"><p>Others</section><pre>x <span class="hljs-comment"># y</span></pre></article>', "Others\nx # y"),
    ('<article><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> <img alt="5" screen"> holds</article>', "So x=1 holds"),
    ('<article><p>Story<figure><pre>code</pre><figcaption>Caption</figcaption></figure></article>', "Story\ncode\nCaption")])
def test_articles_are_not_hidden(page, text):
    assert html_text.main_text(page, set()) == text


def test_repeated_branches_of_a_site_go(spark):
    rows = [(i, "http://a.b/x", f"<div class=more>Read on</div><p>Story {i}</p>") for i in range(30)] + [(None, None, None)]
    found = html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Story {i}" for i in range(30)} | {None: ""}


def test_repeated_branches_in_articles_go(spark):
    page = "<article><h2>Summary</h2><p>Story {}</p><div class=more>Read on</div></article>"
    rows = [(i, "http://a.b/x", page.format(i)) for i in range(500)]
    found = html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Summary\nStory {i}" for i in range(500)}


def test_headings_that_articles_share_stay(spark):
    rows = [(i, "http://a.b/x", f"<article><h2>Summary</h2><p>Story {i}</p></article>") for i in range(30)]
    found = html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Summary\nStory {i}" for i in range(30)}


def test_language_of_held_out_documents(spark, sf0001):
    docs = documents(spark, sf0001).set_index("doc_id")
    found = language_id.document_languages(spark, sf0001).toPandas().set_index("doc_id")
    assert (found.held_out == [zlib.crc32(str(i).encode()) % 5 == 0 for i in found.index]).all()
    told = found[found.held_out & docs.lang.notna()]
    assert (told.lang_pred == docs.lang[told.index]).mean() > 0.9
    blank = spark.createDataFrame([(None,), ("12 !",), ("",)], "text string")
    model = language_id.train(spark.createDataFrame([("the cat", "en"), ("die Katze", "de")], "text string, lang string"))
    assert {tuple(r[0]) for r in blank.select(language_id.language(blank["text"], model)).collect()} == {("und", 0.0)}


def test_copies_do_not_shrink_the_sample_of_a_language(spark):
    texts = spark.range(20000).selectExpr("if(id < 500, concat('text ', id), 'one text') as text", "'en' as lang")
    assert language_id.sampled_texts(texts, 800).count() == 501


def test_quality_ranks_held_out_rows():
    random = np.random.default_rng(5)
    good = (random.random(3000) < 0.7).astype(float)
    views = [(good[:, None] + random.normal(0, 1, (3000, 4))).astype(np.float32) for _ in range(2)]
    known = np.where(np.arange(3000) < 200, good, np.nan)
    scores = quality_model.co_train(views, known).predict(*views).score[200:]
    assert scores[good[200:] == 1].median() > scores[good[200:] == 0].quantile(0.95)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None, None), (2, "a", "s", "en", 1)],
                                 "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality long")
    scored = docs.select(quality_model.quality(*(docs[c] for c in ("text", "source", "lang", "n_chars")), quality_model.train(docs, labels)))
    assert [r[0]["score"] for r in scored.collect()] == [0.5, 0.5]
