"""Filter audits, mixtures and hard negatives against plain versions of themselves, on rows made up for these tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import filter_audit, hard_negatives, mixing

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, id string, `key` int"
LABELS = "doc_id long, quality int, toxic int"


def documents(spark, rows):
    """Documents with columns named like those that the operators use inside."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).repartition(3)


def odd_documents(spark):
    rng = np.random.default_rng(5)
    texts = ["", None, " \t\n", "Hello WORLD a$b", "one two one two one", "x" * 5000, "a b　c", " ".join(f"w{i}" for i in range(250))]
    rows = [(i, texts[rng.integers(len(texts))], ["a", "b", "", None][rng.integers(4)]) for i in range(60)]
    return [*rows, (None, "Hello WORLD a$b", "a")]


# ------------------------------------------------------------------ filter audit


def plain_audit(rows, labels):
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", 1 << 60), 1 << 60 if doc_id is None else doc_id)
    parts = defaultdict(list)
    for doc_id, text, source in rows:
        text, words = text or "", WORDS.findall(text or "")
        failed = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is None or first[text] < doc_id,
        }
        parts[source or ""].append(({k for k, v in failed.items() if v}, *labels.get(doc_id, (0, 0))))
    found = set()
    for part, own in parts.items():
        steps, by_filter = [], Counter()
        for order in permutations("ABCDE"):
            left, gone = own, []
            for step, letter in enumerate(order, 1):
                removed, left = [r for r in left if letter in r[0]], [r for r in left if letter not in r[0]]
                by_filter[letter] += len(removed)
                counts = len(left), len(removed), sum(letter in r[0] for r in gone), sum(r[0] == {letter} for r in own), sum(r[1] for r in removed), sum(r[2] for r in removed)
                steps.append((letter, part, "".join(order), step, *counts))
                gone += removed
        found |= {(*rest, by_filter[letter]) for letter, *rest in steps}
    return found


def test_every_order_of_filters(spark):
    rows = odd_documents(spark)
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 60, 3)}
    table = spark.createDataFrame([*[(i, *marks) for i, marks in labels.items()], (1, None, None), (3, 0, 0)], LABELS)
    found = [tuple(r) for r in filter_audit.audit_filters(documents(spark, rows), table, parts_at_once=3).collect()]
    assert len(found) == 4 * 600 - 600  # null and empty names are one part
    assert set(found) == plain_audit(rows, labels)


def test_audit_of_repeated_rows_and_own_filters(spark):
    docs = documents(spark, [(1, "same", "a"), (1, "same", "a"), (2, "other", "a")])
    labels = spark.createDataFrame([], LABELS)
    found = filter_audit.audit_filters(docs, labels, {"S": F.length("text") < 5}).collect()
    by_step = {(r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"]) for r in found}
    assert by_step == {("SE", 1): (1, 2, 0, 1), ("SE", 2): (1, 0, 1, 0), ("ES", 1): (2, 1, 0, 0), ("ES", 2): (1, 1, 1, 1)}
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_filters(docs, labels, {"E": F.lit(True)})


# ------------------------------------------------------------------ mixing


def plain_targets(sizes, weights, most):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets, total = {}, sum(sizes.values())
    while len(targets) < len(names):
        free = [name for name in names if name not in targets]
        share = (total - sum(targets.values())) / sum(weight[name] for name in free)
        above = [name for name in free if weight[name] * share > most * sizes[name]]
        targets |= {name: most * sizes[name] for name in above} if above else {name: weight[name] * share for name in free}
    return targets


@pytest.mark.parametrize("sizes", [{"a": 5, "b": 900, "c": 40, None: 3, "": 200}, {"a": 1, "b": 1}, {"a": 0, "b": 7}, {"a": 0}])
def test_targets_are_met_to_the_word(spark, sizes):
    rows = [(i, " ".join(["w"] * n) if n else None, name) for name, total in sizes.items() for i, n in enumerate([total // 3, 0, total - total // 3])]
    docs = documents(spark, rows)
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    targets = plain_targets(sizes, (1, 2, 3), 3)
    by_size = defaultdict(list)
    for r in found:
        by_size[r["source_size"]].append(r)
        assert 0 <= r["taken"] <= 3 * r["size"] and r["taken"] == r["copies"] * r["size"] + r["words_of_last"]
    for name, total in sizes.items():
        if list(sizes.values()).count(total) == 1:
            assert sum(r["taken"] for r in by_size[total]) == pytest.approx(targets[name], abs=0.51)
            assert by_size[total][0]["target"] == pytest.approx(targets[name])
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_mixed_texts_hold_what_was_taken(spark):
    docs = documents(spark, [(i, " ".join(f"w{k}" for k in range(i % 7 + 1)) + "\n", "ab"[i % 5 == 0]) for i in range(40)])
    mixture = mixing.mix_sources(docs, weights=(1, 1))
    words = Counter()
    for r in mixing.mixed_texts(docs, mixture).collect():
        words[r["doc_id"]] += len(r["text"].split())
    assert words == {r["doc_id"]: r["taken"] for r in mixture.collect() if r["taken"]}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


# ------------------------------------------------------------------ hard negatives


def plain_negatives(rows):
    found = set()
    for anchor, label, vector in (r for r in rows if r[0] % 10 == 0):
        ranked = sorted(((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor))
        for high, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fitting = [(score, i) for score, i, other in ranked if other != label and 80 * -high <= 100 * -score <= 100 * -high]
            found |= {(anchor, positive, rank, i, -high, -score) for rank, (score, i) in enumerate(fitting[:5], 1)}
    return found


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, label int, vector array<double>, tree string, rank int").repartition(3)


def test_negatives_equal_a_plain_search(spark):
    """Clusters of close, equal and unlike vectors."""
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.integers(-2, 3, 8) * (i % 4)).tolist()) for i in range(400)]
    table = vectors(spark, [(i, label, [float(x) for x in v]) for i, label, v in rows])
    found = [tuple(r) for r in hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert found and len(found) == len(set(found)) and set(found) == plain_negatives(rows)
    # many small trees and many blocks of queries give the same rows
    usable = hard_negatives.usable_rows(table)
    trees = hard_negatives.cover_trees(usable, 6, tree_rows=16)
    assert trees.count() > 10
    asked = usable.filter("vec_id % 10 = 0").withColumn("low", F.array(F.lit(float("-inf")))).withColumn("high", F.array(F.lit(float("inf"))))
    near = hard_negatives.best_rows(trees, asked, True, 5, numbers_at_once=200)
    whole = hard_negatives.best_rows(hard_negatives.cover_trees(usable, 6), asked, True, 5)
    assert sorted(near.collect()) == sorted(whole.collect())


def test_cover_tree_covers(spark):
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(60, 5)), np.ones((5, 5))]) * 100 // 1
    extent = float((points**2).sum(axis=1).max())
    tree = hard_negatives.CoverTree.build(np.arange(65), np.zeros(65, int), points, extent)
    assert sorted(tree.vec_id) == list(range(65))
    extra = np.sqrt(extent - (tree.vector**2).sum(axis=1))
    placed, below = np.column_stack([tree.vector, extra]), [[] for _ in range(65)]
    for i in reversed(range(65)):
        below[i] = [x for child in range(tree.first[i], tree.last[i]) for x in [child, *below[child]]]
        assert all(np.linalg.norm(placed[i] - placed[x]) <= tree.radius[i] + 1e-6 for x in below[i])
    assert sorted(below[0]) == list(range(1, 65))


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    raw = spark.createDataFrame([(1, [0.5, -0.001]), (2, [nan]), (3, [inf, 1.0]), (4, [None, 1.0]), (5, None), (6, [])], "vec_id long, vector array<float>")
    found = {r["vec_id"]: r["v"] for r in raw.select("vec_id", hard_negatives.whole_steps(F.col("vector")).alias("v")).collect()}
    assert found == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: []}
    rows = [(0, 1, [5.0, 0.0]), (1, 1, [4.0]), (1, 2, [9.0]), (2, 2, [4.0, 7.0]), (2, 2, [4.0, 7.0]), (3, None, [4.0]), (4, 2, None), (None, 2, [4.0]), (5, 2, [1e9]), (6, 3, [])]
    found = hard_negatives.mine_negatives(vectors(spark, rows), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 20, 20)]
    assert hard_negatives.mine_negatives(vectors(spark, rows).limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_negatives(vectors(spark, rows), F.lit(False)).count() == 0
