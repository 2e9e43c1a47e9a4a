"""Phrases, repeated lines and ranked search: against reference SQL on the tables and brute force on small odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import compare
import pytest

from tessera.llm import collocations, lexical_search, line_dedup

SCHEMA = "doc_id long, text string, lang string, n_lines string, score double, rank int, line string, query int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "own", 0.5, 9, "own", 1) for i, t, lang in rows], SCHEMA)


def _fold(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_repeated_lines_stay_in_the_last_document(spark):
    draw = random.Random(1)
    lines = ["", " a ", "A", "b b", "B b\t", "long enough é", "Long enough É"]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 6)) + [f"only {i}"]), None) for i in range(60)]
    rows += [(None, "a\nB B", None), (None, None, None), (59, "a\nsecond row", None), (3, "", None), rows[5]]
    found = line_dedup.drop_repeated_lines(_docs(spark, rows), min_chars=1, min_docs=5)
    assert [c for c in found.columns if c != "n_lines"] == ["doc_id", "text", "lang", "score", "rank", "line", "query", "n_dropped"]

    def key(line):
        return _fold(line).strip(" \t\n\x0b\f\r")

    holders = defaultdict(list)
    for i, text, _ in rows:
        for k in {key(line) for line in (text or "").split("\n")} - {""}:
            holders[k].append(-1 if i is None else i)
    last = {k: max(ids) for k, ids in holders.items() if len(ids) >= 5}
    want = Counter()
    for i, text, _ in rows:
        split = (text or "").split("\n")
        kept = [x for x in split if last.get(key(x), i) == i]
        want[i, None if text is None else "\n".join(kept), len(split), len(split) - len(kept)] += 1
    assert Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()) == want


def test_ranking_equals_brute_force(spark):
    draw = random.Random(2)
    vocabulary = [f"w{int(draw.paretovariate(0.6)) % 300}" for _ in range(2000)]
    rows = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 5, 40, 300]))), None) for i in range(700)]
    rows += [(700, None, None), (701, "", None), (702, " .,", None), (None, "w1 w2 nowhere", None), rows[4], (703, "W1-w2,é " * 40000, None)]
    asked = [(1, "w1 w2 W2 é"), (2, " ".join(vocabulary[:60])), (3, None), (4, "absent"), (None, "w7"), (2, "w1")]
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _fold(t)) for _, t, _ in rows]
    documents, length = sum(map(bool, terms)), sum(map(len, terms))
    holders = Counter(t for found in terms for t in set(found))
    want = Counter()
    for name, text in asked:
        scored = []
        for (i, *_), found in zip(rows, terms, strict=True):
            counts, size = Counter(found), 50 + 50 * len(found) * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * size))
                        for t in set(_fold(text).split()))
            scored += [(-score, i)] if score and i is not None else []
        want.update((name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:7], 1))
    found = lexical_search.rank_documents(_docs(spark, rows), spark.createDataFrame(asked, "item_id int, text string"), k=7)
    assert Counter(map(tuple, found.collect())) == want


def test_phrases_equal_brute_force_also_when_not_all_words_are_opened(spark, monkeypatch):
    draw = random.Random(3)
    monkeypatch.setattr(collocations, "FIRST_OPENED", 2)
    words = ["the", "of", "new", "York", "City", "é", "rock-n", "a"]
    texts = ["".join(draw.choice([*words, "the", "new York", "new york city", "x of x"]) + draw.choice([" ", " ", " ", "\t ", ", ", "\n"])
                     for _ in range(draw.randint(1, 60))) for _ in range(80)]
    rows = [(i, t, [None, "en", "en"][i % 3]) for i, t in enumerate(texts)] + [(None, None, "en"), (1, "", "xx"), (1, "never again", "en")]
    rows.append((5, "new york " * 40000 + "end of a long text", "en"))
    for top, least in ((4, 5), (1000, 9)):
        found = collocations.mine_phrases(_docs(spark, rows), least=least, top=top).collect()
        assert Counter(map(tuple, found)) == _phrases(rows, least, top)


def _phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", _fold(text)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    want = Counter()
    for lang, n in counts.items():
        frequent = {p: c for p, c in n.items() if c >= least}
        inner = {(p[i:j], c) for p, c in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and (p, a) not in inner:
                score, _, left, right = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        want.update((lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1))
    return want


def test_empty_tables(spark):
    none = _docs(spark, [(1, "x", "en")]).where("doc_id < 0")
    asked = spark.createDataFrame([(1, "x")], "item_id int, text string")
    for result in (line_dedup.drop_repeated_lines(none), lexical_search.rank_documents(none, asked), collocations.mine_phrases(none),
                   lexical_search.rank_documents(_docs(spark, [(1, "x", "en")]), asked.limit(0))):
        assert result.count() == 0
