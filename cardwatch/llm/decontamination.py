"""Finds and removes passages of test items in documents with a generalised suffix automaton of the items' words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import checkpoint_root
from cardwatch.llm.text import per_value, terms, utf8

WINDOW = 10
#: Test items go to the executors in blocks of so many words, which bounds what a task holds.
BLOCK_WORDS = 1_000_000

_SPAN = pa.struct([("first", pa.int32()), ("last", pa.int32())])
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("spans", pa.list_(_SPAN))])
_FOUND_SQL = "struct<n_words:bigint,n_hit:bigint,items:array<bigint>,spans:array<struct<first:int,last:int>>>"
_CUT = pa.struct([*_FOUND, ("text", pa.binary())])
_CUT_SQL = f"{_FOUND_SQL[:-1]},text:binary>"


class ItemAutomaton:
    """Generalised suffix automaton: every run of words of any item is one path from the start state.

    Reading a document word by word keeps the longest suffix that is a run of some item.  A suffix of
    ``window`` words or more is contaminated; so is the whole sequence of an item that is shorter.
    """

    def __init__(self, items: Iterable[tuple[int | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[int | None]] = [set()]
        short: list[set[tuple[int, int | None]]] = [set()]
        for item, item_words in items:
            state = 0
            for word in item_words:
                state = self._extend(state, self.vocabulary.setdefault(word, len(self.vocabulary)))
                while len(ends) < len(self.link):
                    ends.append(set())
                    short.append(set())
                if len(item_words) >= window:
                    ends[state].add(item)
            if 0 < len(item_words) < window:
                short[state].add((len(item_words), item))
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in reversed(order):
            if self.length[self.link[state]] >= window:
                ends[self.link[state]] |= ends[state]
        # For a matched suffix in each state: the items that hold its last ``window`` words, and the short items it ends with.
        self.items: list[frozenset[int | None]] = [frozenset()] * len(self.link)
        self.short: list[tuple[tuple[int, int | None], ...]] = [()] * len(self.link)
        for state in order:
            above = self.link[state]
            if self.length[state] >= window:
                self.items[state] = self.items[above] if self.length[above] >= window else frozenset(ends[state])
            self.short[state] = (*self.short[above], *short[state])
        self.telling = [bool(self.items[s] or self.short[s]) for s in range(len(self.link))]

    def _state(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state`` plus ``word`` alone, parted from longer runs when they share one."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.steps[target]))
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def find(self, document: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word spans (first, one past the last) inside item windows, merged, and the items they come from."""
        steps, link, length, telling = self.steps, self.link, self.length, self.telling
        spans: list[tuple[int, int]] = []
        found: set[int | None] = set()
        state = matched = 0
        for at, word in enumerate(map(self.vocabulary.get, document), 1):
            after = steps[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = steps[state].get(word)
            if after is None:
                continue
            state = after
            matched += 1
            if not telling[state]:
                continue
            hit = 0
            if matched >= self.window:
                hit = matched
                found |= self.items[state]
            for size, item in self.short[state]:
                if size <= matched:
                    hit = max(hit, size)
                    found.add(item)
            if hit:
                first = at - hit
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at))
        return spans, {item for item in found if item is not None}


def _blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("long"), utf8(text)).toLocalIterator():
        item_words = terms(row[1] and bytes(row[1]))
        if block and size + len(item_words) > block_words:
            yield block
            block, size = [], 0
        block.append((row[0], item_words))
        size += len(item_words)
    yield block


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def mark_contamination(
    documents: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``documents`` with a column ``contamination``: n_words, n_hit, items and the word spans found.

    One pass over the documents for each block of items, without a shuffle; of several blocks, a task
    holds one at a time.  All other columns pass through unread, and repeated rows stay; a column
    already named ``contamination`` is replaced.  A null or empty text has no words and no hits; a null or
    empty item matches nothing; hits of items without an id count, but list no id.
    """
    return _marked(documents, items, text, item_id, item_text, window, block_words)


def _marked(
    documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    window: int = WINDOW, block_words: int = BLOCK_WORDS, cut: bool = False,
) -> DataFrame:
    """``documents`` with ``contamination``; with ``cut``, it also has the text without the spans, or null if there are none.

    Texts are searched and cut in one call, as each further Python step of a task takes a process of its own.
    """
    spark = documents.sparkSession
    kind, kind_sql = (_CUT, _CUT_SQL) if cut else (_FOUND, _FOUND_SQL)
    out = documents.withColumn("contamination", F.lit(None).cast(kind_sql))
    for number, block in enumerate(_blocks(items, item_id, item_text, block_words)):
        if number:
            checkpoint_root(spark)
            out = out.checkpoint()
        shared = spark.sparkContext.broadcast(ItemAutomaton(block, window))

        def make(shared=shared):
            automaton = shared.value

            def find(raw, before):
                document = terms(raw)
                spans, found = automaton.find(document)
                if before:
                    spans = _merged([*spans, *((s["first"], s["last"]) for s in before["spans"])])
                    found |= set(before["items"])
                marks = [{"first": first, "last": last} for first, last in spans]
                result = {"n_words": len(document), "n_hit": sum(last - first for first, last in spans), "items": sorted(found), "spans": marks}
                return result | {"text": _cut(raw, marks) if marks else None} if cut else result

            return find

        # a filter on what is found would otherwise have every text searched twice
        search = per_value(make, kind, kind_sql, once=True)
        out = out.withColumn("contamination", search(utf8(text), F.col("contamination")))
    return out


def _cut(raw: bytes, spans: list[dict]) -> bytes:
    """The text without the words of ``spans``; a line feed stands for each."""
    drop, out, at, kept = iter(spans), [], 0, 0
    span = next(drop, None)
    position = 0
    for number, word in enumerate(terms(raw)):
        if span is None:
            break
        # words keep their length in bytes, and between them stand only separators
        start = _next_word(raw, position)
        position = start + len(word)
        if number == span["first"]:
            at = start
        if number == span["last"] - 1:
            out.append(raw[kept:at])
            kept, span = position, next(drop, None)
    return b"\n".join([*out, raw[kept:]])


def _next_word(raw: bytes, position: int) -> int:
    while not terms(raw[position:position + 1]):
        position += 1
    return position


def remove_contamination(
    documents: DataFrame, items: DataFrame, *, text: str = "text", max_coverage: float = 0.5, **options,
) -> DataFrame:
    """``documents`` without the passages of ``items``: each found span is cut out of the text.

    A document of whose words more than ``max_coverage`` were hit is dropped whole.  Others keep all their
    columns and, if nothing was found, their exact text.  Limits and odd rows as in ``mark_contamination``.
    """
    marked = _marked(documents, items, text, cut=True, **options)
    found = F.col("contamination")
    return (
        marked.where(found["n_hit"] <= F.lit(max_coverage) * found["n_words"])
        .withColumn(text, F.coalesce(found["text"].cast("string"), F.col(text)))
        .drop("contamination")
    )
