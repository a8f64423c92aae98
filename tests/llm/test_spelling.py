"""Near words, forms and roots against comparing every pair of words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from cardwatch.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 5 * n else None
        out[word] = form, n, len(near), counts[form] if form else None
    def root(word):
        return root(out[word][0]) if out[word][0] else word
    return {w: (form, root(w), *rest) for w, (form, *rest) in out.items()}


def test_variants_equal_comparing_all_pairs(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abÿé", k=draw.randrange(6, 9))) for _ in range(250)] + ["aaaaaa", "aaaaaaa", "ababab", "bababa", "short"]
    words += [w[:i] + draw.choice("abÿ") + w[i + draw.randrange(2):] for w in words[:150] for i in [draw.randrange(6)]]
    texts = [" ".join(w.upper() if w.isascii() and i % 2 else w for i in range(draw.choice([2, 5, 6, 30, 200]))) + ", 7日" for w in words]
    documents = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string").repartition(4)
    got = spelling.spelling_variants(documents).collect()
    counts = Counter(w for t in texts for w in spelling.spread_letters(t).decode("latin-1").split())
    expected = plain_variants({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected
    assert any(form and root != form for form, root, *_ in expected.values())
    assert len(got) == len(expected)


def test_words_are_runs_of_latin_letters(spark):
    documents = spark.createDataFrame([("Ab'aB ÀB×ż àb ab",), (None,)], "text string")
    assert {r.word: r.n for r in spelling.count_words(documents).collect()} == {"ab": 3, "Àb×": 1, "àb": 1}


def test_pivots_are_the_cheapest_disjoint_pair():
    order = {g: (i, c) for i, (g, c) in enumerate([("ab", 1), ("bc", 1), ("cd", 4), ("de", 9), ("ef", 9)])}
    assert spelling.choose_grams("abcdef", order)["pivots"] == [{"gram": "ab", "place": 0}, {"gram": "cd", "place": 2}]


def test_no_words_at_all(spark):
    empty = spark.range(0).select(F.lit("x").alias("text"))
    assert spelling.spelling_variants(empty).count() == 0


def test_no_join_sends_all_words_to_every_task(spark):
    words = spark.createDataFrame([("letter",), ("lettre",), ("latter",)], "word string")
    near = spelling.near_words(words)
    assert sorted(map(tuple, near.collect())) == [("latter", "letter"), ("letter", "latter")]
    documents = spark.createDataFrame([("letter latter " * 6,)], "text string")
    for frame in (near, spelling.spelling_variants(documents)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
