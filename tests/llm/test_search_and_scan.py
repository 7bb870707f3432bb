"""Lexical search, licence notices and token alignment against plain Python over small made-up tables."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickflow.llm import lexical_search, token_alignment
from tickflow.llm.lexical_search import search_documents
from tickflow.llm.license_scan import CONTAINMENT, NOTICES, PHRASES, STRIDE, scan_licenses
from tickflow.llm.sentencepiece_codec import Merger
from tickflow.llm.token_alignment import align_tokens, rate_links, sentencepiece_pieces
from tickflow.sources.tables import checkpoint_dir

from .conftest import SCHEMA

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_ranking(docs, items):
    found = [(i, re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(t))) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    counts = [(i, len(t), Counter(t)) for i, t in found]
    holders = Counter(w for _, _, c in counts for w in c)
    out = []
    for item, text in items:
        query = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text)))
        scores = []
        for i, n, c in counts:
            m = 10 + 90 * n * n_docs // total
            score = 0
            for w in query & set(c):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                score += weight * (1000000000 * c[w] // (1000 * c[w] + 8 * m))
            scores.append((-score, i is None, i))
        best = sorted(s for s in scores if s[0] < 0)[:10]
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(best, 1)]
    return sorted(map(str, out))


@pytest.mark.parametrize(("segment", "queries", "at_once"), [(8192, 2000, 256), (7, 3, 2)])
def test_search_equals_scoring_every_document(spark, odd_rows, no_docs, monkeypatch, segment, queries, at_once):
    for name, value in (("SEGMENT", segment), ("QUERIES", queries), ("AT_ONCE", at_once)):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(9)
    lexicon = ["The", "cat", "É1", "x9", "日本", "dog,", "(a)", "b_c", "it's"] + [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(len(lexicon))]
    rows = list(odd_rows[:-4]) + [
        (100 + i, " ".join(rng.choices(lexicon, weights, k=rng.randrange(1, 60))), "en", "s", 1) for i in range(150)
    ]
    rows += [(400 + i, "same words here", "en", "s", 1) for i in range(15)]  # ties
    items = [(i, " ".join(rng.choices(lexicon, k=6))) for i in range(6)] + [(7, "same words"), (8, None), (9, "?"), (None, "cat")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"lang": "score", "source": "rank"})
    queries_table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = [tuple(r) for r in search_documents(docs, queries_table).collect()]
    assert sorted(map(str, got)) == brute_ranking([r[:2] for r in rows], items)
    assert search_documents(no_docs, queries_table).count() == search_documents(docs, queries_table.limit(0)).count() == 0


def brute_notices(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    places, base, labels, score = [], set(), set(), 0.0
    for phrase, label in PHRASES:
        phrase = phrase.split()
        if at := [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]:
            places, base, labels, score = places + at, base | {label}, labels | {label}, 1.0
    for begin in range(0, len(words), STRIDE):
        block = set(words[begin : begin + 2 * STRIDE])
        for notice, label in NOTICES:
            wanted = set(notice.split())
            if len(wanted & block) >= math.ceil(CONTAINMENT * len(wanted)):
                labels, score = labels | {label}, max(score, len(wanted & block) / len(wanted))
    ends = (min(places), max(places)) if places else (None, None)
    return (len(words), len(places), *ends, sorted(base), sorted(labels), score)


def test_notices_equal_looking_at_every_block(spark, odd_rows, no_docs):
    rng = random.Random(10)
    parts = [t for t, _ in (*PHRASES, *NOTICES)] + ["All rights. RESERVED", "CC-BY", "license", "the", "é", "under", "cc"]
    rows = list(odd_rows)
    for i in range(150):
        words = []
        for part in rng.choices(parts, k=rng.randrange(1, 5)):
            part = part.split()
            if rng.random() < 0.4:  # one word of the notice is another
                part[rng.randrange(len(part))] = "other"
            words += part + rng.choices(["filler", "of", "to"], k=rng.randrange(20))
        rows.append((100 + i, rng.choice([" ", "\n", ", "]).join(words), "en", "s", 1))
    docs = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"lang": "words", "source": "label", "n_chars": "row"})
    got = sorted(str(tuple(r)) for r in scan_licenses(docs).collect())
    assert got == sorted(str((i, *brute_notices(t))) for i, t, *_ in rows)
    assert scan_licenses(no_docs).count() == 0
    with pytest.raises(ValueError, match="16 words"):
        scan_licenses(docs, phrases=[("word " * 17, "long")])


def brute_alignment(text, encoder, pieces, bytes_of_a, bytes_of_b):
    """Groups as text and all overlapping pairs, from the byte ranges of every two tokens."""
    a, b = encoder.encode(f" {text}", add_special_tokens=False).ids if text else [], pieces.encode(text or "")
    whole = f" {text}".encode()
    if not text or b"".join(bytes_of_a[i] for i in a) != whole or b"".join(bytes_of_b[i] for i in b) != whole:
        return 0, 0, "", []

    def ranges(ids, names):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at := at + len(names[i])))
        return out

    a, b = ranges(a, bytes_of_a), ranges(b, bytes_of_b)
    cuts = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = [
        "|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
        for low, high in zip([0, *cuts], cuts, strict=False)
    ]
    return len(a), len(b), ";".join(groups), [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]


@pytest.mark.parametrize("share", [0.0, 0.01, 1.1])
def test_alignment_equals_comparing_all_tokens(spark, odd_rows, monkeypatch, share):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIR", share)
    checkpoint_dir(spark)
    encoder, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoder.encode_special_tokens = True
    rng = random.Random(11)
    pool = ["a", " ", "  ", "\n", "é", "the", "ing", "日本", "😀", "<|endoftext|>", "<s>", "0", "12", "don't", "\x00", "\t"]
    texts = [r[1] for r in odd_rows[:13]] + ["▁", "a ▁ b"] + ["".join(rng.choices(pool, k=rng.randrange(25))) for _ in range(120)]
    rows = [(i % 100, t, "en", "s", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed({"lang": "links", "source": "groups"})
    aligned = align_tokens(docs, BYTES, PIECES).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    bytes_of_b = sentencepiece_pieces(open(PIECES, "rb").read())
    got = rate_links(aligned, len(bytes_of_b)).collect()

    bytes_of_a = token_alignment.byte_level_pieces(open(BYTES).read())
    found = [brute_alignment(t, encoder, pieces, bytes_of_a, bytes_of_b) for t in texts]
    counts, most = Counter(link for *_, links in found for link in links), Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = [
        (i, n_a, n_b, groups.count(";") + (groups != ""), groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        for (i, *_), (n_a, n_b, groups, links) in zip(rows, found, strict=True)
    ]
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert sorted(map(str, want)) == sorted(str(tuple(r[c] for c in names)) for r in got)
    assert any(groups == "" for *_, groups, _ in found[13:15])


def test_words_of_alignment_are_split_where_both_tokenizers_split():
    encoder, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    merger, rng = Merger(open(PIECES, "rb").read()), random.Random(12)
    pool = ["a", " ", "  ", "\n", "\t", "é", "the", "ing", "日本", "0", "don't", ".", ",", "\x1c", "\u3000"]
    for text in [" a\n  b", " one two, three", *(" " + "".join(rng.choices(pool, k=20)) for _ in range(300))]:
        words = token_alignment.WORD.findall(text)
        assert "".join(words) == text
        assert [i for w in words for i in encoder.encode(w, add_special_tokens=False).ids] == encoder.encode(text, add_special_tokens=False).ids
        if pieces.normalize(text[1:]).replace("▁", " ") == text:
            assert merger.encode_words([w.replace(" ", "▁") for w in words])[0].tolist() == pieces.encode(text[1:])
    assert token_alignment.WORD.findall(" one two, three") == [" one", " two,", " three"]


def test_alignment_of_no_rows(spark, no_docs):
    aligned = align_tokens(no_docs, BYTES, PIECES).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    assert rate_links(aligned, 32_000).count() == 0
