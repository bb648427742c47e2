"""Row-wise text operators: page text, languages, token counts, fingerprints. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os

import pytest

from eventlake.llm import fingerprints, html_text, language_id, token_counts

DOCS = "doc_id long, text string, lang string, source string, score string"


@pytest.mark.parametrize(("html", "text"), [
    (None, ""),
    ("", ""),
    ("<p>One&amp;two\n  three<br>four</p><p></p><p>Five.", "One&two three four\n\nFive."),
    ("<body><nav><a>Home</a></nav><article><header><h1>Title</h1><span>by X</span></header><p>Body text.</p>"
     "<div class='comments'><p>First!</p></div></article><aside>More</aside><footer>(c)</footer>", "Title\n\nBody text."),
    ("<script>var t='</p>';</script><style>p{}</style><main><p><b>Bold start<br><p>Next one</main><form><p>Send</form>", "Bold start\n\nNext one"),
    ("<form><article><p>Inside a page-wide form</p></article></form>", "Inside a page-wide form"),
    ("<div class='has-sidebar'><p>Kept text here</p></div><div id='cookie-notice'>We use cookies</div>", "Kept text here"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("tag", ["div", "section"])
def test_article_in_two_parts(tag):
    first, second = "The first part is the longer one. " * 12, "The second part ends the story. " * 8
    menu = "<div><a href='/'>Home</a> <a href='/b'>News</a></div>"
    html = f"<body>{menu}<div><{tag}><p>{first}</p></{tag}><{tag}><p>{second}</p></{tag}></div>{menu}</body>"
    assert html_text.main_text(html) == f"{first.strip()}\n\n{second.strip()}"


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a  b", "x"), (1, "u", "<p>a  b", "x"), (2, None, None, None)], "page_id long, url string, html string, text string")
    rows = html_text.extract_main_text(pages).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in rows) == [(1, "a b", 3), (1, "a b", 3), (2, "", 0)]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_language_held_out_accuracy(spark, data_root):
    found = language_id.document_languages(spark, os.path.join(data_root, "sf0.01")).where("held_out")
    truth = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    total, right = found.join(truth, "doc_id").selectExpr("count(*)", "count_if(lang = lang_pred)").first()
    assert total > 200 and right >= 0.98 * total


def test_language_odd_rows(spark):
    rows = [(i, text, lang, None, "x") for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5)]
    rows += [(10, None, "en", None, None), (11, "123 !?", None, None, None), (12, "", "de", None, None), (12, "the dog", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = [(r.doc_id, r.lang_pred, r.score) for r in language_id.identify_languages(docs).orderBy("doc_id", "score").collect()]
    assert [lang for _, lang, _ in found] == ["en", "de"] * 5 + ["und", "und", "und", "en"]
    assert all(0 <= score <= 1 for _, _, score in found)
    assert {r.lang_pred for r in language_id.identify_languages(docs.withColumn("lang", docs.lang.substr(9, 1)).where("false")).collect()} == set()
    assert language_id.keep_identified(docs).columns == docs.columns
    assert sorted(r.doc_id for r in language_id.keep_identified(docs).collect()) == [*range(10), 12]


def test_token_counts_equal_the_library(spark, tmp_path):
    sentencepiece = pytest.importorskip("sentencepiece")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = ["", None, " ", "a", "a b", " a  b ", "a\n b\t c ", "▁ x▁ y", "<s> </s> <unk>", "日本語 テスト", "x" * 300 + " y", "a b", "  a　b", "1,000.50 -- %%%"]
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts)], "doc_id long, text string, n_tokens int")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    want = [(i, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 4) for i, t in enumerate(texts)]
    cache = str(tmp_path / "cache")
    for _ in range(2):  # the second run finds everything in the cache
        assert [tuple(r) for r in token_counts.count_tokens(docs, model, cache, limit=4).orderBy("doc_id").collect()] == want
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts})
    assert token_counts.count_tokens(docs.limit(0), model, str(tmp_path / "none")).count() == 0


def test_fingerprints_follow_the_order_of_ids(spark):
    texts = {7: "abc" * 40, 3: None, 5: "héllo wörld", 9: "z", 6: "abc" * 40}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, block string")
    rows = {r.doc_id: r for r in fingerprints.compare_fingerprints(docs).collect()}
    ids = sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        own, after = texts[i] or "", texts[following] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert rows[i].n_chars == len(own)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[6].fingerprint == rows[7].fingerprint and rows[6].near_next == 1.0
    assert rows[3].fingerprint == "" and rows[3].near_next == 0.0
    assert fingerprints.compare_fingerprints(docs.limit(0)).count() == 0
    assert fingerprints.compare_fingerprints(docs.limit(1)).count() == 1


def test_sketches_estimate_containment_and_merge():
    short, rest = " ".join(f"word{i * i}" for i in range(800)), " ".join(f"other{i * 7}" for i in range(9000))
    a, b, both = fingerprints.sketch(short), fingerprints.sketch(rest), fingerprints.sketch(short + " " + rest)
    assert fingerprints.containment(a, both) > 0.95
    assert fingerprints.likeness(a, b) < 0.05
    assert fingerprints.likeness(fingerprints.merged(a, b), both) > 0.98
    assert (fingerprints.from_text(fingerprints.as_text(a)) == a).all()
