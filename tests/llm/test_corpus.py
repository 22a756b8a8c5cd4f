"""Operators over whole corpora, compared with direct computations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from plain_words import words_of
from pyspark.sql import functions as F

from farebox.llm import mixing, neighbours, passages, repeats, similar


def test_similar_documents_equal_all_pairs(docs, rows, none):
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words_of(r[1])) else set() for r in rows]
    linked = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)}
    root = list(range(len(rows)))
    for _ in rows:
        for i, j in linked:
            root[i] = min(root[i], root[j])
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar.similar_documents(docs).collect()}
    assert got == {i: (root[i], sum(a == i for a, _ in linked)) for i in range(len(rows))}
    assert similar.one_of_each(docs).count() == len(set(root))
    assert similar.similar_documents(none).count() == 0


def test_large_buckets_are_compared_in_parts(docs, monkeypatch):
    whole = sorted(similar.similar_documents(docs).collect())
    monkeypatch.setattr(similar, "PART", 4)
    monkeypatch.setattr(similar, "SMALL_BUCKET", 4)
    assert sorted(similar.similar_documents(docs).collect()) == whole


def test_repeated_bytes_equal_a_count_of_all_strings(docs, rows, none):
    length, texts = 200, [(r[1] or "").encode() for r in rows]
    count = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, text in enumerate(texts):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if count[text[k : k + length]] > 1:
                gone[k : k + length] = True
        left = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert (got[i].n_bytes, got[i].n_removed) == (len(text), int(gone.sum()))
        assert left == (text if got[i].kept is None else bytes(got[i].kept))
    assert repeats.remove_repeats(none).count() == 0


def test_repeated_passages_are_found(docs, rows, none):
    places: dict[tuple, set[int]] = {}
    for i, r in enumerate(rows):
        own = words_of(r[1])
        for k in range(len(own) - 49):
            places.setdefault(tuple(own[k : k + 50]), set()).add(i)
    got = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    shared = [found for found in places.values() if len(found) > 1]
    assert shared and all(len({got[i].class_id for i in found}) == 1 for found in shared)
    assert all(got[i].n_repeated >= 50 for found in shared for i in found)
    # The last rows but one are null, empty, short, long and repetitive texts of their own.
    assert all(got[i].n_repeated == 0 and got[i].class_id == i for i in range(len(rows) - 9, len(rows) - 1))
    assert passages.repeated_passages(none).count() == 0


def _classes(spark, texts: list[list[str]]) -> list[int]:
    found = passages.repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    return [r.class_id for r in found.orderBy("doc_id").collect()]


@pytest.mark.parametrize("crowd", [passages.CROWD, 8])
def test_passages_of_frequent_lines_are_found(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    dice, texts = np.random.default_rng(5), []
    text = lambda n: [f"w{i}" for i in dice.integers(0, 1 << 40, n)]
    for _ in range(20):  # each run of words of a passage stands in ten other texts
        passage = text(60)
        texts += [text(20) + passage + text(20) for _ in range(2)]
        texts += [text(30) + passage[k : k + 20] + text(30) for k in range(0, 41, 10) for _ in range(10)]
    got = _classes(spark, texts)
    assert got == [i - 1 if i % 52 == 1 else i for i in range(len(texts))]


def test_a_passage_that_one_text_repeats_is_found(spark):
    dice, texts = np.random.default_rng(6), []
    text = lambda n: [f"w{i}" for i in dice.integers(0, 1 << 40, n)]
    for _ in range(20):
        notice = text(50)
        texts += [text(30) + notice + text(30), [w for _ in range(300) for w in notice + text(60)]]
    assert _classes(spark, texts) == [i - i % 2 for i in range(len(texts))]


def test_a_common_passage_gives_few_different_windows(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(passages, "run_dir", lambda spark, job: str(tmp_path / job))
    dice = np.random.default_rng(8)
    text = lambda n: [f"w{i}" for i in dice.integers(0, 1 << 40, n)]
    notice = text(60)
    assert set(_classes(spark, [text(40) + notice + text(40) for _ in range(300)])) == {0}
    # Whatever stands next to the passage makes no window of its own, so the windows don't grow with the texts.
    assert spark.read.parquet(str(tmp_path / "passages" / "contents")).count() < 300


def test_a_word_said_again_and_again_gives_few_windows():
    runs = np.r_[np.arange(1, 101), np.full(1_000, 7), np.arange(200, 300)].astype(np.uint64)
    could = passages.could_repeat(np.zeros(len(runs), bool), np.zeros(len(runs), int), 46)
    low, high, least = passages.compact_windows(runs, could, 46)
    begun = np.concatenate([np.arange(a, b - 44) for a, b in zip(low, high, strict=True)])
    assert begun.tolist() == list(range(len(runs) - 45))  # every passage lies in one window
    assert (high - low < 91).all() and (least == 7).sum() < 30


def test_passages_with_a_changed_word_reach_the_recall(spark):
    dice, texts = np.random.default_rng(7), []
    text = lambda n: [f"w{i}" for i in dice.integers(0, 1 << 40, n)]
    for _ in range(1_000):
        passage = text(50)
        texts += [text(10) + passage + text(10), text(10) + passage[:25] + text(1) + passage[26:] + text(10)]
    got = _classes(spark, texts)
    assert sum(got[i] == got[i + 1] for i in range(0, len(got), 2)) >= passages.RECALL * 1_000


def test_repeated_words_lie_between_exact_copies_and_a_search_of_all_passages(spark):
    dice, texts = np.random.default_rng(3), []
    text = lambda n: [f"w{i}" for i in dice.integers(0, 1 << 40, n)]
    passages_held = [text(n) for n in (50, 55, 70, 120, 49, 30)]
    for n in range(24):
        changed = [word if dice.random() > 0.01 * (n % 2) else "changed" for word in passages_held[n % 6]]
        texts.append(text(int(dice.integers(0, 60))) + changed + text(int(dice.integers(5, 60))) + passages_held[(n + 1) % 6])
    runs = [[tuple(t[k : k + 5]) for k in range(len(t) - 4)] for t in texts]

    def repeated(own: int, needed: float) -> int:
        """Words in stretches of 46 runs of which at least `needed` stand in one other text."""
        covered = set()
        for other in set(range(len(texts))) - {own}:
            held = set(runs[other])
            shared = np.array([run in held for run in runs[own]], float)
            for k in np.flatnonzero(np.convolve(shared, np.ones(46), "valid") >= needed - 1e-9).tolist():
                covered.update(range(k, k + 50))
        return len(covered)

    made = passages.repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    got = {r.doc_id: r.n_repeated for r in made.collect()}
    assert all(repeated(i, 46) <= got[i] <= repeated(i, 46 * 8 / 9) for i in got) and sum(n > 0 for n in got.values()) > 15


def test_targets_and_taken_words(docs, rows, none):
    got = mixing.mix_plan(docs).select("document.source", "size", "source_size", "target", F.aggregate("copies", F.lit(0).cast("long"), lambda s, c: s + c["words"]).alias("taken")).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    weights = dict(zip(sorted(s for s in sizes if s) + [None], (5, 2, 1, 5), strict=True))
    targets, open_sources = {}, set(sizes)
    while True:  # what is above twice a source's size goes to the others
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in sizes if s not in open_sources)
        targets = {s: rest * weights[s] / sum(weights[o] for o in open_sources) if s in open_sources else 2 * sizes[s] for s in sizes}
        above = {s for s in open_sources if targets[s] > 2 * sizes[s]}
        if not above:
            break
        open_sources -= above
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(targets[source])
        assert abs(sum(r.taken for r in own) - targets[source]) <= 0.5
    assert all(r.taken <= 2 * r["size"] for r in got)
    first, again = (sorted(map(str, mixing.mixed(docs).collect())) for _ in range(2))
    assert first == again
    assert mixing.mix_plan(none).count() == 0


def test_neighbours_reach_their_recall(spark):
    dice = np.random.default_rng(3)
    vectors = dice.normal(size=(600, 24)).astype("float32")
    vectors[1::40] = vectors[0]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    exact, found = vectors.astype("float64") @ vectors.astype("float64").T, 0
    for q in range(0, 600, 20):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(r.score == pytest.approx(exact[q, r.vec_id]) for r in own)
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-exact[q, i], i))[:20]
        found += len({r.vec_id for r in own} & set(best))
    assert found >= 0.9 * 20 * 30
    few = table.where("vec_id < 5")
    assert neighbours.nearest_neighbours(few, few.where("vec_id = 0")).count() == 4
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
