"""Tokenizers against their libraries, language models on held-out text, and main text of pages."""

from __future__ import annotations

import math
import os
import random
import tempfile
import time
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tickflow.llm.language_id import fit_language_filter, predict_language
from tickflow.llm.main_text import extract_main_text, main_text
from tickflow.llm.sentencepiece_codec import encode_and_decode, encode_texts
from tickflow.llm.token_files import read_token_files, write_token_files
from tickflow.llm.word_cache import WordCache

from .conftest import SCHEMA

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_sentencepiece_library(odd_docs, odd_rows):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rng = random.Random(1)
    pool = ["a", "aa", " ", "  ", "\n", "é", "the", "==", "日本", "😀", "▁", "0", "x" * 40, "\x00"]
    texts = ["".join(rng.choices(pool, k=rng.randrange(40))) for _ in range(2000)]
    got = encode_texts(open(PIECES, "rb").read(), texts)
    assert [x.tolist() for x in got] == model.encode(texts, add_bos=True, add_eos=True)
    for row in encode_and_decode(odd_docs, PIECES).collect():
        assert row.decoded == model.decode(np.frombuffer(row.ids, "<u4").tolist())
        assert any(i == row.doc_id and (t or "") == row.decoded for i, t, *_ in odd_rows)


def test_token_files_round_trip(odd_docs, odd_rows, no_docs):
    model = Tokenizer.from_file(BYTES)
    folder = tempfile.mkdtemp(prefix="token-files-")
    got = read_token_files(write_token_files(odd_docs, BYTES, f"{folder}/odd"), f"{folder}/odd").collect()
    want = [(i, [*model.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, *_ in odd_rows]
    assert sorted(map(str, want)) == sorted(str((r.id, np.frombuffer(r.ids, "<u4").tolist())) for r in got)
    got.sort(key=lambda r: r.start)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    ids = [-1 if r.id is None else r.id for r in got]
    assert ids == sorted(ids)
    assert read_token_files(write_token_files(no_docs, BYTES, f"{folder}/none"), f"{folder}/none").count() == 0


def test_special_tokens_in_texts_give_their_ids(spark):
    texts = ["<|endoftext|>", "a  <|endoftext|>b", "x.<|endoftext|> \n y<|endoftext|><|endoftext|>,", "<|endoftext|"]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], SCHEMA)
    folder = tempfile.mkdtemp(prefix="token-files-")
    got = {r.id: np.frombuffer(r.ids, "<u4").tolist() for r in read_token_files(write_token_files(docs, BYTES, folder), folder).collect()}
    model = Tokenizer.from_file(BYTES)
    assert got == {i: [*model.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_any_number_of_languages(spark):
    rng = random.Random(16)
    letters = {f"l{k:02d}": [chr(0x4E00 + 20 * k + i) for i in range(20)] for k in range(130)}  # made-up languages

    def rows(count, first):
        return [(first + i, "".join(rng.choices(x, k=80)), lang, "s", 1) for lang, x in letters.items() for i in range(count)]

    labelled = spark.createDataFrame(rows(6, 0), SCHEMA).selectExpr("lang", "text", "doc_id AS id")
    got = predict_language(spark.createDataFrame(rows(1, 100), SCHEMA), fit_language_filter(labelled)).collect()
    assert len(got) == 130 and all(r.lang == r.lang_pred for r in got)


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    rng = random.Random(6)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "vwxyz"}  # made-up languages

    def text(lang):
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(20))

    labelled = [(lang, text(lang), i) for i in range(60) for lang in letters] + [(None, "vv", 1), ("aa", None, 2)]
    languages = fit_language_filter(spark.createDataFrame(labelled, "lang string, text string, id long"))
    unseen = [(i, text(lang), lang, "s", 1) for i in range(40) for lang in letters]
    got = predict_language(spark.createDataFrame(unseen, SCHEMA), languages).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got) and all(0 <= r.score <= 1 for r in got)
    odd = predict_language(odd_docs, languages).collect()
    assert {r.lang_pred for r in odd if not (r.text or "").strip()} == {"und"}
    nothing = fit_language_filter(no_docs.selectExpr("lang", "text", "doc_id AS id"))
    assert {r.lang_pred for r in predict_language(odd_docs, nothing).collect()} == {"und"}


def test_a_full_word_cache_keeps_frequent_words():
    asked = []

    def encode(words):
        asked.extend(words)
        return np.array([len(w) for w in words], np.int64), np.ones(len(words), np.int64)

    cache = WordCache(str.split, encode, max_words=10)
    texts = [" ".join(["usual", *("x" * (8 * i + k + 1) for k in range(8)), "usual"]) for i in range(6)]
    for text in texts:
        assert cache.encode([text, ""])[0].tolist() == [len(w) for w in text.split()]
    assert asked.count("usual") == 1 and len(cache.index) <= 18


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("<<< >", ""),
        (
            "<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>One&nbsp; &amp;\n<b>two</b>.<p>Three<aside>See"
            " also</aside><script>var a='</p>'</script></article><div class=comments><p>I agree</p></div><footer>c</footer>",
            "Title\nOne & two.\nThree",
        ),
    ],
)
def test_main_text_of_made_up_pages(spark, html, text):
    pages = spark.createDataFrame([(1, "u", html, "x")], "page_id long, url string, html string, text string")
    (row,) = extract_main_text(pages).collect()
    assert (row.text, row.n_chars) == (text, len(text))


ARTICLE = f"<h1>A title</h1><p>{'some plain words of an article ' * 8}</p><p>{'and other words ' * 9}</p>"


@pytest.mark.parametrize(
    "page",
    [
        *(
            f"<div class='{names}'><div class=inner>{ARTICLE}</div></div>"
            for names in (
                "site has-sidebar", "layout no-sidebar", "with-header", "modal-open", "entry-content share-enabled",
                "elementor-widget", "content-sidebar-wrap", "overflow not-hidden",
            )
        ),
        f"<form><div><article>{ARTICLE}</article></div></form>",
        f"<div class='sidebar-right'><main>{ARTICLE}</main></div>",
        f"<article><div class='entry-header'>{ARTICLE}</div></article>",
    ],
)
def test_articles_stay_in_any_layout(page):
    text = main_text(f"<body><div class=main-nav><a>Home</a></div>{page}<div class='page-footer'>About this site</div></body>")
    assert text.split("\n") == ["A title", ("some plain words of an article " * 8).strip(), ("and other words " * 9).strip()]


@pytest.mark.parametrize("name", ["sidebar", "sidebar-left", "commentList", "ad-slot-3", "cookie-banner", "related-posts", "post-comments"])
def test_named_parts_beside_the_article_go(name):
    beside = "<p>" + "many words that are not of the article " * 5 + "</p>"
    assert main_text(f"<article>{ARTICLE}</article><div class='x' id='{name}'>{beside}</div>").count("\n") == 2


def test_broken_markup_takes_linear_time():
    start = time.monotonic()
    for part in ("<a ", "<!", "<!--", "<textarea>", "</script ", "<p class='"):
        main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 10
    assert main_text("<article>Words of the page<!-- no end > <p>more") == "Words of the page"
