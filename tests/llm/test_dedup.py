"""Exact, near, passage and line deduplication and decontamination against plain Python."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from pathlib import Path

from tickflow.llm.components import connected_components
from tickflow.llm.decontamination import drop_contaminated, find_contamination
from tickflow.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tickflow.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from tickflow.llm.language_id import keep_known_languages
from tickflow.llm.passage_dedup import remove_repeated_passages
from tickflow.llm.site_boilerplate import remove_boilerplate
from tickflow.sources.tables import checkpoint_dir

from .conftest import SCHEMA, sentence


def lowered(text):
    return (text or "").encode().lower()


def test_components_end_with_the_last_change(spark):
    """A chain needs steps; stars are the result already, so their links are stored once and read."""
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 80), (91, 80), (85, 85)], "a long, b long")
    want = {i: 0 for i in range(41)} | {i: 80 for i in (80, 90, 91)}
    assert sorted(map(tuple, connected_components(links).collect())) == sorted(want.items())
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.glob("**/rdd-*"))
    assert connected_components(links.where("b = 80")).count() == 3
    assert len(set(folder.glob("**/rdd-*")) - before) == 1


def test_exact_groups(odd_docs, odd_rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        groups[lowered(text)].append(doc_id)
    want = []
    for ids in groups.values():
        best = max((i for i in ids if i is not None), default=None)
        want += [(i, best, len(ids)) for i in ids]
    got = mark_exact_duplicates(odd_docs).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size)) for r in got)
    assert sum(r.kept for r in got) == len(groups)


def test_exact_drop_keeps_one_row_and_all_columns(odd_docs, odd_rows, no_docs):
    clashing = odd_docs.withColumnRenamed("source", "text_sha256").withColumnRenamed("lang", "keep_id")
    kept = drop_exact_duplicates(clashing)
    assert kept.columns == clashing.columns
    assert len(kept.collect()) == len({lowered(r[1]) for r in odd_rows})
    assert drop_exact_duplicates(no_docs).count() == mark_exact_duplicates(no_docs).count() == 0


def shingles(text):
    words = lowered(text).split()
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_components(rows):
    sets = [shingles(text) for _, text, *_ in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[find(i)] = find(j)
    least = {}
    for i, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(str((r[0], len(s), least.get(find(i)))) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))


def test_near_duplicates_equal_all_pairs(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(8)
    rows, base = list(odd_rows), sentence(rng, 90).split()
    for i in range(60):  # copies of one text with more and more changed words, and copies of those
        words = list(base) if i % 3 else rows[-1][1].split()
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        rows.append((100 + i, " ".join(words), "en", "s", 1))
    got = group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in got) == brute_components(rows)
    assert drop_near_duplicates(no_docs).count() == 0
    kept = [r.doc_id for r in drop_near_duplicates(odd_docs).collect()]
    assert 5 in kept and 6 not in kept and 7 in kept


def test_benchmark_text_is_found_with_substituted_words(spark, odd_docs, no_docs):
    rng = random.Random(2)
    item, other = sentence(rng, 40), sentence(rng, 40)
    changed = item.split()
    for i in (3, 12, 21, 30):
        changed[i] = "changed"
    texts = {1: f"{other} {item.upper()} {other}", 2: f"{other} {' '.join(changed)}", 3: other, 4: " ".join(item.split()[:9])}
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts.items()], SCHEMA).unionByName(odd_docs)
    benchmark = spark.createDataFrame([(7, item), (None, None), (8, "two words")], "item_id long, text string")
    assert [r.item_ids for r in find_contamination(docs, benchmark).collect()] == [[7], [7]]
    kept = drop_contaminated(docs, benchmark)
    assert kept.count() == docs.count() - 2 and kept.columns == docs.columns
    assert drop_contaminated(no_docs, benchmark).count() == 0


def test_every_window_of_an_item_counts(spark):
    rng = random.Random(14)
    item = sentence(rng, 100).split()
    other = sentence(rng, 100).split()
    texts = [  # made up: parts of the item at their places in other words
        [*item[:8], *other[8:34], *item[34:66], *other[66:92], *item[92:]],
        [*item[:8], *other[8:50], *item[50:65], *other[65:92], *item[92:]],
        [w if i % 5 else "other" for i, w in enumerate(item)],
        [w if i % 4 else "other" for i, w in enumerate(item)],
    ]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", 1) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    kept = drop_contaminated(docs.withColumnsRenamed({"lang": "key", "source": "item"}), benchmark)
    want = []
    for i, text in enumerate(texts):
        same = [a == b for a, b in zip(text, item, strict=True)]
        want += [i] * (max(sum(same[s : s + 25]) for s in range(76)) < 20)
    assert sorted(r.doc_id for r in kept.collect()) == want == [1, 3]


def test_stages_keep_clashing_columns(spark):
    rng = random.Random(15)
    rows = [(i, sentence(rng, 30), "en", f"s{i}", 7) for i in range(20)]
    for clashing in (["score", "lang_pred"], ["kept_key", "component"], ["_kept", "key"]):
        docs = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed(dict(zip(["source", "n_chars"], clashing, strict=True)))
        for stage in (keep_known_languages, drop_near_duplicates):
            assert sorted(map(tuple, stage(docs).collect())) == rows


def test_short_benchmark_items_are_found_at_any_position(spark):
    rng = random.Random(3)
    items = {n: sentence(rng, n) for n in (8, 9, 10)}
    texts = {(n, at): f"{sentence(rng, 20 + at)} {item} {sentence(rng, 20)}" for n, item in items.items() for at in range(4)}
    docs = spark.createDataFrame([(10 * n + at, t, "en", "s", 1) for (n, at), t in texts.items()], SCHEMA)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert sorted(r.item_ids for r in find_contamination(docs, benchmark).collect()) == sorted([n] for n, _ in texts)


def test_repeated_passages_go_and_offsets_fit(spark, odd_docs, no_docs):
    rng = random.Random(4)
    passage = ". ".join(sentence(rng, 15) for _ in range(4)) + "."
    own = [sentence(rng, 30) + "." for _ in range(3)]
    texts = [f"{own[0]}\n{passage}\nYes.", f"{own[1]} {passage.upper()}", f"{passage}\n{own[2]}\nYes."]
    got = {r.doc_id: r for r in remove_repeated_passages(
        spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], SCHEMA)
    ).collect()}
    assert got[0].text == texts[0] and got[0].removed == []
    for i in (1, 2):
        (span,) = got[i].removed
        assert texts[i][span.start : span.end].lower() == passage
        assert got[i].text == texts[i][: span.start] + texts[i][span.end :]
    assert remove_repeated_passages(odd_docs).count() == odd_docs.count()
    assert remove_repeated_passages(no_docs).count() == 0


def test_repeated_passages_go_where_they_end_inside_a_sentence(spark):
    rng = random.Random(6)
    head, middle, tail, everyday = (sentence(rng, n) for n in (20, 8, 20, 8))
    texts = [  # made-up near copies: the sentences around the middle one have other words at their far ends
        f"{middle}. {sentence(rng, 30)}.",
        f"one {head}. {middle}. {tail} two. {everyday}.",
        f"three {head}. {middle}. {tail} four. {sentence(rng, 9)}. {everyday}.",
    ]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert got[0].removed == got[1].removed == []
    (span,) = got[2].removed
    assert texts[2][span.start : span.end] == f"{head}. {middle}. {tail}"


def brute_passages(texts):
    """The texts left when every run of 25 words that stands earlier is cut, in plain Python."""
    seen, out = set(), {}
    for key, text in texts:
        words = [(m.start(), m.end(), m[0].lower()) for m in re.finditer(r"\w+", text)]
        cut = [False] * len(words)
        for i in range(len(words) - 24):
            window = tuple(w for *_, w in words[i : i + 25])
            if window in seen:
                cut[i : i + 25] = [True] * 25
            seen.add(window)
        out[key] = " ".join(w for (*_, w), gone in zip(words, cut, strict=True) if not gone)
    return out


def test_passages_equal_looking_up_every_window(spark):
    rng = random.Random(12)
    sentences = [sentence(rng, rng.randrange(3, 12)) for _ in range(60)]
    texts = []
    for i in range(80):
        own = [sentence(rng, rng.randrange(1, 14)) for _ in range(3)]
        start = rng.randrange(50)
        shared = " . ".join(sentences[start : start + rng.randrange(1, 10)]).split()
        shared = shared[rng.randrange(3) : len(shared) - rng.randrange(3)]
        texts.append((i, ". ".join([own[0], " ".join(shared).replace(" .", "."), own[1], rng.choice(sentences), own[2]]) + "."))
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts], SCHEMA).withColumnsRenamed({"lang": "key", "source": "first"})
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert {i: " ".join(re.findall(r"\w+", r.text.lower())) for i, r in got.items()} == brute_passages(texts)
    assert sum(len(r.removed) > 0 for r in got.values()) > 20


def test_everyday_sentences_stay_and_split_passages_go(spark):
    rng = random.Random(13)
    everyday, parts = [sentence(rng, 6) + "." for _ in range(5)], [sentence(rng, 12) + "." for _ in range(4)]
    texts = [f"{sentence(rng, 30)}. {x} {sentence(rng, 30)}." for x in everyday]
    texts += [" ".join(everyday), " ".join(parts[:2]), " ".join(parts[2:]), " ".join(parts), "Own words. " + " ".join(parts)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert [i for i, text in enumerate(texts) if got[i] != text] == [9] and got[9] == "Own words. "


def test_lines_on_many_sites_go(spark, odd_docs, no_docs):
    rows = [(i, f"own line {i}\n Shared LINE \nnear{i // 9}", "en", f"site{i}", 1) for i in range(18)]
    got = remove_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=10).collect()
    assert sorted(r.text for r in got) == sorted(f"own line {i}\nnear{i // 9}" for i in range(18))
    assert {r.removed_lines for r in got} == {1}
    same = remove_boilerplate(odd_docs)
    assert sorted(map(str, same.select("text").collect())) == sorted(map(str, odd_docs.select("text").collect()))
    assert remove_boilerplate(no_docs).count() == 0


def test_boilerplate_equals_counting_sites_of_every_line(spark):
    rng = random.Random(17)
    pool = [sentence(rng, 4) for _ in range(40)]
    rows = []
    for i in range(300):  # line k of the pool stands on about k sites
        lines = [x for k, x in enumerate(pool) if rng.random() < 0.1 and i % 40 <= k]
        rows.append((i, "\n".join([f"own {i}", *lines, ""]), f"found{i}", rng.choice([None, f"s{i % 40}"]), i))
    sites = defaultdict(set)
    for _, text, _, site, _ in rows:
        for line in text.split("\n"):
            sites[line].update({site} - {None})
    want = {}
    for i, text, *_ in rows:
        want[i] = "\n".join(x for x in text.split("\n") if not x or len(sites[x]) < 10)
    assert {len(sites[x]) >= 10 for x in pool} == {True, False}
    clashing = {"lang": "found", "n_chars": "key"}
    got = remove_boilerplate(spark.createDataFrame(rows, SCHEMA).withColumnsRenamed(clashing)).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert all(r.found == f"found{r.doc_id}" and r.key == r.doc_id for r in got)
