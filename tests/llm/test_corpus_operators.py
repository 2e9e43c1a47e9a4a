"""Dedup, mixing, packing and models on small rows that the tests build, against brute force."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from tessera.llm import exact_dedup, jaccard_join, language_model, mixing, packing, quality, vector_dedup
from tessera.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, source string, size long, kept boolean"
WORDS = [f"{a}{b}" for a in ("ba", "ko", "Mi", "éu", "zz") for b in ("ra", "lo", "ti", "ne,", "x.")]


def _texts(seed: int = 3) -> list[str | None]:
    draw = random.Random(seed)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, 80))) for _ in range(60)]
    base = " ".join(draw.choices(WORDS, k=120))
    near = [base.replace(" ", "  ", 1), base.upper().replace("É", "é"), base + " tail", base[: len(base) // 2]]
    return [None, "", " \n", "one", "One", *texts, base, *near, *texts[:5], " ".join(draw.choices(WORDS, k=6000))]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, [None, "a", "b", "c"][min(i % 7, 3)], 1, True) for i, t in enumerate(texts)], SCHEMA)


def _fold(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def _words(text):
    return [w for w in _fold(text).replace("\n", " ").split(" ") if w]


def _components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(spark, keep):
    texts = _texts()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(_fold(t), []).append(i)
    for row in exact_dedup.mark_duplicates(_docs(spark, texts), keep=keep).collect():
        group = groups[_fold(row["text"])]
        best = min(group) if keep == "smallest" else max(group)
        assert (row["keep_id"], row["group_size"], row["kept"]) == (best, len(group), row["doc_id"] == best)
    assert exact_dedup.drop_duplicates(_docs(spark, texts)).count() == len(groups)


def test_exact_duplicates_of_rare_texts(spark):
    texts = [None, "", "Two É", "two É", None, "", None, *map(str, range(1500))]  # no text has enough copies to be spread
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.mark_duplicates(_docs(spark, texts)).collect()}
    assert {i: found[i] for i in range(8)} == {
        0: (0, 5, True), 1: (0, 5, False), 2: (2, 2, True), 3: (2, 2, False), **{i: (0, 5, False) for i in (4, 5, 6)}, 7: (7, 1, True)}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates(spark, words, percent):
    texts = _texts()
    sets = []
    for t in texts:
        w = _words(t)
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    linked = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = _components(range(len(sets)), linked)
    rows = jaccard_join.similar_groups(_docs(spark, texts), words=words, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_shingles_of_a_short_text_alone():
    texts = ["", "a", "a b", "a b c", "a b c d", "a b c d e"]
    together = [s.tolist() for s in shingle_sets(texts, 5)]
    assert [s.tolist() for t in texts for s in shingle_sets([t], 5)] == together
    assert [len(s) for s in together] == [0, 1, 1, 1, 1, 1]


def test_mix_meets_targets(spark):
    texts = [" ".join(["w"] * (5 + i % 40)) for i in range(900)] + [None, ""]
    docs = _docs(spark, texts)
    mix = mixing.mix_sources(docs)
    rows = mix.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs).collect()))
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"] == 3 * len(_words(texts[r["doc_id"]]))
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert math.isclose(sum(target.values()), sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 128 for s in target)
    given = mixing.take_mix(docs)
    assert given.columns == docs.columns and sum(len(_words(r["text"])) for r in given.collect()) == sum(taken.values())


def test_mix_takes_each_row_once_when_ids_are_null_or_shared(spark):
    texts = [" ".join([f"w{i}"] * (i + 1)) for i in range(30)]
    docs = spark.createDataFrame([(None if i % 3 else 7, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    given = mixing.take_mix(docs, block_words=1).collect()  # a single source gives every text once
    assert sorted((r["doc_id"] or 0, r["text"]) for r in given) == sorted((0 if i % 3 else 7, t) for i, t in enumerate(texts))


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    texts = [*_texts(), "a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>  y <|endoftext", "<|endoftext|> one two"]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = [[*e.ids, 0] for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found, sequences = {i: {} for i in range(len(texts))}, {}
    for r in packing.pack_documents(_docs(spark, texts)).collect():
        found[r["doc_id"]][r["start"]] = r["ids"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == packing.checksum(np.array(r["ids"])) and r["length"] == len(r["ids"])
    assert [[t for _, ids in sorted(found[i].items()) for t in ids] for i in found] == wanted
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024


def test_related_texts_share_windows_across_many_shards(spark, monkeypatch):
    draw = random.Random(4)
    common = [a + b + c for a in ("ba", "ko", "mi", "ne") for b in ("ra", "lo", "ti", "su") for c in ("n", "s", "l")]
    topics = ["volcano", "violin", "harbour", "chess", "glacier", "saffron", "railway", "falcon", "pottery", "eclipse"]
    texts = [" ".join(draw.choices(common, k=100)) for _ in range(960)]
    texts += [" ".join(draw.sample([f"{t}"] * 12 + draw.choices(common, k=88), 100)) for t in topics for _ in range(4)]
    related = [range(960 + 4 * i, 964 + 4 * i) for i in range(len(topics))]

    def together(shard_documents: int) -> int:
        monkeypatch.setattr(packing, "SHARD_DOCUMENTS", shard_documents)
        windows = {}
        for r in packing.pack_documents(_docs(spark, texts)).collect():
            windows.setdefault(r["doc_id"], set()).add(r["sequence_id"])
        return sum(any(windows[a] & windows[b] for b in group if b != a) for group in related for a in group)

    in_one_index = together(1000)
    assert together(50) >= in_one_index > 0


def test_lattice_cells_hold_near_vectors_and_stay_small():
    draw = np.random.default_rng(3)
    near, step, others = (vector_dedup.unit_rows(draw.standard_normal((n, 64))) for n in (2000, 2000, 40000))
    step = vector_dedup.unit_rows(step - (near * step).sum(axis=1)[:, None] * near)
    moved = 0.98 * near + np.sqrt(1 - 0.98 ** 2) * step

    def cells(unit):
        return vector_dedup.cell_ids(unit, vector_dedup.TABLES, vector_dedup.PROBES, vector_dedup.WIDTH, vector_dedup.SEED)

    a, b = cells(near), cells(moved)
    meet = (a[:, :, :1] == b).any(axis=(1, 2)) | (b[:, :, :1] == a).any(axis=(1, 2))
    assert meet.mean() >= 0.999
    found = cells(others)[:, 0]
    homes = dict(zip(*np.unique(found[:, 0], return_counts=True), strict=True))
    assert sum(homes.get(c, 0) for c in found.ravel()) / len(found) - 1 < 0.5


def test_near_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((40, 16))
    vectors = np.concatenate([centres, centres[:20] + 0.03 * draw.standard_normal((20, 16)), centres[:3], 7 * centres[3:5]]).tolist()
    rows = [(i, v, i % 2 if i < 60 else None if i == 64 else (i - 60) % 2) for i, v in enumerate(vectors)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, [1.0, None], 1), (104, [1.0, 2.0], 1), (105, [], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, g in rows[:65] if g is not None}
    group = {i: g for i, _, g in rows}
    linked = [(a, b) for a in unit for b in unit if a < b and group[a] == group[b] and unit[a] @ unit[b] >= 0.98]
    expected = _components([r[0] for r in rows], linked)
    degree = Counter(i for pair in linked for i in pair)
    for r in vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect():
        assert (r["n_links"], r["component_id"], r["kept"]) == (degree[r["vec_id"]], expected[r["vec_id"]], expected[r["vec_id"]] == r["vec_id"])


def test_quality_on_held_out_texts(spark):
    good = [t for t in _texts(8) if t and len(_words(t)) > 8]
    rows = [(i, t if i % 2 else t.replace(" ", " | ")) for i, t in enumerate(good + good[::-1] + _texts(9)[10:50])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows if i % 3] + [(9999, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model).collect()
    held = [(r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored if r["doc_id"] % 3 == 0]
    assert sum(held) / len(held) > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x")], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, model).collect())


def test_text_probability(spark):
    texts = _texts()
    docs = _docs(spark, texts)
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in [*_words(t), "\n"])
    total = sum(counts.values())
    base = score = 0.0
    for r in language_model.score_texts(docs, docs["doc_id"] % 4 != 0).collect():
        words = [*_words(texts[r["doc_id"]]), "\n"]
        wanted = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r["base_score"], wanted, rel_tol=1e-9)
        base, score = base + wanted, score + r["score"]
    assert score > base


def test_context_tells_words_of_one_class_apart(spark):
    # Both endings are equally frequent and of one class; only the word before decides.
    texts = [f"{a} {b} {i}" for i in range(8000) for a, b in (("red", "hat"), ("blue", "cat"))]
    asked = ["red hat", "blue cat", "red cat", "blue hat"]
    docs = _docs(spark, [*texts, *asked])
    found = {r["doc_id"] - len(texts): r for r in language_model.score_texts(docs, docs["doc_id"] < len(texts)).collect()}
    assert all(math.isclose(found[i]["base_score"], found[0]["base_score"], rel_tol=1e-9) for i in range(4))
    assert min(found[0]["score"], found[1]["score"]) > max(found[2]["score"], found[3]["score"]) + 0.1


def test_model_probabilities_add_up_to_one():
    """Over every outcome of class and choices, in any context and with any weights."""
    dice = np.random.default_rng(3)
    priors = language_model.Priors.from_masses(dice.random((language_model.CLASSES, 8)) + 0.1, 100)
    weights = dice.normal(size=language_model.SLOTS * language_model.CLASSES + priors.word_slots).astype(np.float32)
    total = 0.0
    for c in range(language_model.CLASSES):
        for leaf in range(8):
            tokens, classes, first = np.array([77, 123, leaf]), np.array([4, 9, c]), np.array([0, 3])
            unigram = priors.classes[c] + priors.leaves[c * 8 + leaf]
            total += math.exp(unigram + language_model.context_gain(weights, priors, tokens, classes, first)[2])
    assert math.isclose(total, 1, rel_tol=1e-4)


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (exact_dedup.mark_duplicates(none), jaccard_join.similar_groups(none), mixing.mix_sources(none), packing.pack_documents(none),
                   quality.score_quality(none, quality.fit_quality(none, labels)), vector_dedup.link_vectors(vectors),
                   language_model.score_texts(none, none["kept"])):
        assert result.count() == 0
