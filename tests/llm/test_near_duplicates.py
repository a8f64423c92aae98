import random

import numpy as np

from cardwatch.llm.components import connected_components
from cardwatch.llm.ngram_join import least_differences, parity_field, similar_groups
from cardwatch.llm.storage import Workspace
from corpus_pipeline import drop_near_duplicates


def _brute(rows, percent=80):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    name = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and name[a] > name[b]:
                    name[a] = name[b]
                    changed = True
    return {i: (len(sets[i]), name[i]) for i in sets}


def _edited(base, edits, rng):
    out = list(base)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"e{rng.random()}"
    return " ".join(out)


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    rows, passage = [], [f"shared{k}" for k in range(40)]
    for g in range(4):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([60, 150, 300]))]
        # copies with so many changed words that similarities lie on both sides of the bound
        rows += [_edited(base, rng.randrange(0, len(base) // 25 + 1), rng) for _ in range(25)]
        rows += [" ".join(base)] * 3
    rows += [" ".join([*passage, *(f"x{rng.random()}" for _ in range(60))]) for _ in range(20)]
    rows += [None, "", " \t\n", "one two", "One  TWO", "one two three four five", "the " * 400, "the " * 700]
    rows = list(enumerate(rows))
    rng.shuffle(rows)
    # a column that the operator uses inside must not disturb it
    found = similar_groups(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, size int")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute(rows)


def test_no_rows_null_ids_and_repeats(spark):
    schema = "doc_id long, text string"
    assert similar_groups(spark.createDataFrame([], schema)).count() == 0
    found = similar_groups(spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (9, "A b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.doc_id) == [(4, 4), (4, 4), (9, 4)]
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_one_document_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{k}{n}" for n in range(40)) for k in "abc")
    rows = [(7, one), (7, one), (3, one + " more"), (None, one), (None, two), (None, two), (5, three), (5, "short"), (None, None), (None, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in drop_near_duplicates(spark, documents, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, one + " more"), (None, two), (5, three), (5, "short"), (None, None), (None, "")], key=str)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test")).collect()
    assert {r.node: r.component for r in found} == {**{k: 10 for k in range(10, 41)}, **{k: 100 for k in range(100, 160)}}


def test_parity_fields_never_overstate_differences():
    rng = np.random.default_rng(5)
    pool = rng.integers(-(1 << 62), 1 << 62, 6_000)
    sets = [np.unique(rng.choice(pool, size, replace=False)) for size in (1, 2, 63, 64, 65, 900, 1_100, 5_000, 5_900)]
    sets.append(sets[-1][30:])
    fields = list(map(parity_field, sets))
    a, b = (side.ravel() for side in np.indices((len(sets), len(sets))))
    least = least_differences(fields, fields, a, b)
    apart = np.array([len(np.setxor1d(sets[i], sets[j])) for i, j in zip(a, b)])
    assert (least <= apart).all() and (least[a == b] == 0).all()
    # two long sets with half of their n-grams in common are told apart
    assert least[(a == 6) & (b == 5)] > 0.12 * (1_100 + 900)
