"""Groups spelling variants: words one edit apart, each led to the far commoner word that it stands for.

Near words are found by pivotal grams.  Of a word's bigrams, in a fixed order from rare to frequent, the first three are
its prefix and two of them that share no letter are its pivots.  One edit can't destroy both pivots, so of two near words
one has a pivot in the other's prefix, at a place that one edit can reach and with all letters on one side unchanged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import Workspace
from cardwatch.llm.text import per_value

#: Words that a task counts before it hands them on.
COUNTED = 500_000
#: Bigrams that one edit can leave none of: two for the letter that it touches, and one more.
PREFIX = 3

# Latin-1 bytes: letters A-Z in lower case, a-z and all from U+00C0 stay; the rest parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def spread_letters(text: str | None) -> bytes:
    """One byte for each code point: letters of Latin-1, with A-Z in lower case, and spaces for all others."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS)


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): runs of the letters A-Z, a-z and U+00C0 to U+00FF in whole texts, with A-Z in lower case."""

    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(spread_letters(value.as_py()).split())
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    counted = documents.select(F.col(text).cast("string")).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def bigrams(word: str) -> list[str]:
    return [word[i:i + 2] for i in range(len(word) - 1)]


def choose_grams(word: str, order: dict[str, tuple[int, int]]) -> dict:
    """The ``prefix`` and ``pivots`` of a word, as (gram, place), and the rank of the prefix's ``last`` gram.

    ``order`` gives each bigram's rank and the number of words that have it.  The prefix holds every place of its last
    gram.  The pivots are the two disjoint grams of the prefix that the fewest words have.
    """
    grams = bigrams(word)
    last = sorted(order[gram][0] for gram in grams)[PREFIX - 1]
    prefix = [(gram, place) for place, gram in enumerate(grams) if order[gram][0] <= last]
    # best[i]: the cheapest single gram among the first i of the prefix; a pair adds a gram to the best one that ends before it
    best: list[tuple | None] = [None]
    pair = None
    for i, (gram, place) in enumerate(prefix):
        cost = order[gram][1]
        before = sum(p <= place - 2 for _, p in prefix[:i])
        if best[before] and (pair is None or best[before][0] + cost < pair[0]):
            pair = best[before][0] + cost, best[before][1], (gram, place)
        best.append(min(filter(None, (best[-1], (cost, (gram, place)))), key=lambda b: b[0]))
    shown = lambda grams: [{"gram": gram, "place": place} for gram, place in grams]
    return {"last": last, "prefix": shown(prefix), "pivots": shown(pair[1:])}


_GRAMS = pa.list_(pa.struct([("gram", pa.string()), ("place", pa.int32())]))
_CHOICE = pa.struct([("last", pa.int32()), ("prefix", _GRAMS), ("pivots", _GRAMS)])
_CHOICE_SQL = "struct<last: int, prefix: array<struct<gram: string, place: int>>, pivots: array<struct<gram: string, place: int>>>"


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): distinct words of at least four letters that differ by one letter put in, left out or replaced; both ways."""
    letters = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))
    counts = words.select(F.explode(F.array_distinct(letters)).alias("gram")).groupBy("gram").count()
    # 90 letters make 8,100 bigrams at most, however many words there are
    order = {gram: (rank, count) for rank, (count, gram) in enumerate(sorted((r["count"], r["gram"]) for r in counts.collect()))}
    choice = per_value(lambda: lambda word: choose_grams(word, order), _CHOICE, _CHOICE_SQL)
    chosen = words.select("word", F.length("word").alias("size"), choice(F.col("word")).alias("c"))
    sides = lambda word: F.explode(F.array(  # a word up to the gram, or from it on: one of them outlives the edit
        F.struct(F.lit("left").alias("side"), F.substring(F.col(word), F.lit(1), F.col("place") + 2).alias("part")),
        F.struct(F.lit("right").alias("side"), F.substring(F.col(word), F.col("place") + 1, F.col("size")).alias("part")),
    ))
    prefix = chosen.select(F.col("word").alias("near"), "size", F.col("c.last").alias("near_last"), F.explode("c.prefix").alias("g"))
    prefix = prefix.select("near", "size", "near_last", "g.place").select("near", "size", "near_last", sides("near").alias("s"))
    pivots = chosen.select("word", "size", F.col("c.last").alias("last"), F.explode("c.pivots").alias("g"))
    pivots = pivots.select("word", "size", "last", "g.place").select("word", "size", "last", sides("word").alias("s"))
    pivots = pivots.select("word", "last", "s.side", "s.part", F.explode(F.array(*(F.col("size") + i for i in (-1, 0, 1)))).alias("size"))
    # Words take little room as a file, but their parts are many times larger: too large to send whole to every task.
    parts = prefix.select("near", "size", "near_last", "s.*").hint("merge")
    found = pivots.join(parts, ["side", "part", "size"]).where("last <= near_last and word <> near")
    found = found.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")
    return found.union(found.select("near", "word")).distinct()


def spelling_variants(
    documents: DataFrame, *, text: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5,
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word with enough letters that occurs often enough.

    ``n`` counts the word and ``n_near`` its near words among those listed.  ``form`` is the commonest near word (of
    several, the first in code-point order) if it occurs at least ``times`` as often as the word, else null; ``root`` is
    where the forms lead in the end, or the word itself.  Null and empty texts have no words; repeated rows count each.
    """
    if least_letters < 4 or times < 2:
        raise ValueError("words need four letters for two disjoint bigrams, and forms must be commoner than their variants")
    work = Workspace(documents.sparkSession, "spelling-variants")
    words = work.keep(count_words(documents, text).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = F.coalesce(-F.col("best.less") >= times * F.col("n"), F.lit(False))
    listed = work.keep(words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n"),
    ))
    # Each turn doubles the number of forms followed; every form is commoner than the last, so the ways are short.
    ways = listed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = work.keep(ways.join(on.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ways = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return listed.join(ways.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
