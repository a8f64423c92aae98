"""Cuts long passages out of a corpus that occur earlier in it, found with a growing family of suffix arrays.

The corpus counts as one text, documents in the order of their ids.  Its suffix array is kept thin: of each run of
``length`` bytes, only the suffix at its anchor is listed, the place whose next ``GRAM`` bytes have the smallest hash.
Equal runs have equal anchors, so none is missed.  The arrays are tables ordered by that hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import Workspace
from cardwatch.llm.text import per_value, utf8

#: Leading bytes by which suffixes are ordered and matched before their text is compared.
GRAM = 32
#: Batches in which a table enters the index.
BATCHES = 4
#: Text that is hashed at a time, in bytes.
CHUNK = 1 << 20
#: Different surroundings of one anchor that a task compares at once; those of commoner anchors are compared run by run.
TOGETHER = 20_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64(24)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * _FACTOR) ^ (right + (left >> np.uint64(29)))


def _hashes(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each of the rising ``sizes``, a hash of so many bytes from each place."""
    found, have, out = data.astype(np.uint64) + np.uint64(1), 1, []
    for size in sizes:
        while have < size:
            step = min(have, size - have)
            found = _joined(found[:-step], found[step:])
            have += step
        mixed = found * _FACTOR
        out.append(mixed ^ (mixed >> np.uint64(32)))
    return out


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def anchored_runs(data: np.ndarray, sizes: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text number, first byte, bytes, hash at the anchor, hash of all) of stretches whose runs of ``length`` bytes share an anchor.

    ``data`` holds texts of ``sizes`` bytes one after another, less than 16 MiB in all.  Every run of ``length``
    bytes of a text lies in exactly one stretch.  Where an anchor's bytes recur within a stretch, the stretch is cut in
    two or more, so that the hash shows up as repeated.
    """
    width = length - gram + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    hashes, runs = _hashes(data, gram, length)
    places = np.arange(len(hashes), dtype=np.uint64)
    best = _least((hashes >> _PLACE_BITS << _PLACE_BITS) | places, width)  # the first of equal ones
    place = (best & np.uint64((1 << 24) - 1)).astype(np.int64)
    anchor = hashes[place]
    text = np.repeat(np.arange(len(sizes)), sizes)
    whole = text[:len(anchor)] == text[length - 1:]
    moved = np.r_[True, place[1:] != place[:-1]]
    changed = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:len(anchor)] != text[:len(anchor) - 1]) | (whole[1:] != whole[:-1])]
    cut = changed.copy()
    again = np.flatnonzero(moved & ~changed)
    if len(again):
        starts = np.flatnonzero(changed)
        found = np.searchsorted(starts, again, "right") - 1
        several, first = np.unique(found, return_index=True)
        cut[again[first]] = True
        ends = np.r_[starts[1:], len(anchor)]
        for r in several[(ends - starts)[several] > width]:
            cut[starts[r] + width:ends[r]:width] = True
    first = np.flatnonzero(cut)
    size = np.diff(np.r_[first, len(anchor)]) + length - 1
    kept = whole[first]
    first, size = first[kept], size[kept]
    begins = np.cumsum(sizes) - sizes
    content = _joined(runs[first], runs[first + size - length])  # two runs cover a stretch
    return text[first], first - begins[text[first]], size, anchor[first], content


def repeated_runs(data: np.ndarray, sizes: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(stretch number, offset in it) of the runs of ``length`` bytes that equal a run at a smaller place, in this order.

    ``data`` holds stretches of ``sizes`` bytes one after another; ``places`` says where each begins in the corpus.
    """
    runs_in = sizes - length + 1
    stretch = np.repeat(np.arange(len(sizes)), runs_in)
    within = np.arange(len(stretch)) - np.repeat(np.cumsum(runs_in) - runs_in, runs_in)
    at, place = (np.cumsum(sizes) - sizes)[stretch] + within, places[stretch] + within
    hashes = _hashes(data, length)[0][at]
    order = np.lexsort((place, hashes))
    hashes, place = hashes[order], place[order]
    new = np.r_[True, hashes[1:] != hashes[:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = np.flatnonzero(place > place[first])
    runs = np.lib.stride_tricks.sliding_window_view(data, length)
    equal = [
        (runs[at[order[part]]] == runs[at[order[first[part]]]]).all(axis=1)  # the bytes decide, not the hash
        for part in np.array_split(later, len(later) // 50_000 + 1)
    ]
    found = np.sort(order[later[np.concatenate(equal)]])
    return stretch[found], within[found]


class SuffixArrays:
    """An index that grows by batches: arrays of 1, 2, 4, ... batches, none of which is as large as another."""

    def __init__(self, work: Workspace):
        self.work = work
        self.levels: list[tuple[int, DataFrame]] = []  # batches in the array, the array
        self.repeated: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """Orders a batch of suffixes (gram, ...) and scans it against each array for leading bytes that both have."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, one), (_, other) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._array(one.union(other))))
            self.work.drop(one, other)
        batch = self._array(suffixes)
        counts = batch.groupBy("gram").agg(F.count("*").alias("n"))
        found = counts.where("n > 1").select("gram")
        if self.levels:
            found = found.union(self._all().select("gram").join(counts.select("gram").hint("shuffle_hash"), "gram", "left_semi"))
        self.repeated.append(self.work.keep(found.distinct()))
        self.levels.append((1, batch))

    def _all(self) -> DataFrame:
        first, *more = (array for _, array in self.levels)
        return reduce(DataFrame.union, more, first)

    def _array(self, suffixes: DataFrame) -> DataFrame:
        return self.work.keep(suffixes.repartition("gram").sortWithinPartitions("gram"))

    def matches(self) -> DataFrame:
        """All suffixes whose leading bytes occur more than once in the index."""
        return self._all().join(reduce(DataFrame.union, self.repeated).distinct().hint("shuffle_hash"), "gram", "left_semi")

    def drop(self) -> None:
        self.work.drop(*(array for _, array in self.levels), *self.repeated)


def _numbered(documents: DataFrame, doc_id: str, text: str, work: Workspace) -> tuple[DataFrame, int]:
    """The texts in the order of their ids, each with the place in the corpus at which it begins, and the partitions."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(utf8(F.col(text).cast("string")), F.lit(b"")).alias("text"))
    order = [F.col("doc_id").isNull(), F.col("doc_id")]
    schema = f"doc_id {ordered.schema['doc_id'].dataType.simpleString()}, text binary, at bigint"

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40  # so that places grow from one partition to the next
        for batch in batches:
            sizes = np.diff(np.frombuffer(batch.column(1).buffers()[1], np.int32)[batch.column(1).offset:][:batch.num_rows + 1]) + 1
            ends = at + np.cumsum(sizes, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - sizes)], ["doc_id", "text", "at"])
            at = int(ends[-1]) if len(ends) else at

    return work.keep(ordered.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(place, schema)), parts


def _texts(batch: pa.RecordBatch, overlap: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Joined texts of about ``CHUNK`` bytes, with each one's size, place and start; longer texts come in parts that overlap."""
    parts: list[tuple[bytes, int, int]] = []
    held = 0

    def joined() -> tuple[np.ndarray, ...]:
        texts, places, starts = zip(*parts)
        return np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]), np.array(places, np.int64), np.array(starts)

    for value, at in zip(batch.column(0), batch.column(1).to_pylist()):
        raw = value.as_py()
        for start in range(0, max(1, len(raw) - overlap), CHUNK):
            parts.append((raw[start:start + CHUNK + overlap], at, start))
            held += len(parts[-1][0])
            if held >= CHUNK:
                yield joined()
                parts, held = [], 0
    if parts:
        yield joined()


def _suffixes(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """(gram, content, at, start, size) for each anchor: where the text begins, and the stretch of runs that share the anchor."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, sizes, places, starts in _texts(batch, length - 1):
                text, first, size, anchor, content = anchored_runs(data, sizes, length, gram)
                columns = anchor.view(np.int64), content.view(np.int64), places[text], (starts[text] + first).astype(np.int32), size.astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["gram", "content", "at", "start", "size"])

    return texts.select("text", "at").mapInArrow(run, "gram bigint, content bigint, at bigint, start int, size int")


def _with_text(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """Adds ``piece``, the bytes of each stretch.  Texts meet lists of places, not one row for each."""
    fields = [c for c in stretches.columns if c != "at"]
    lists = stretches.groupBy("at").agg(F.collect_list(F.struct(*fields)).alias("found"))

    def filled(one: Column) -> Column:
        return F.struct(*(one[c].alias(c) for c in fields), F.substring(F.col("text"), one["start"] + 1, one["size"]).alias("piece"))

    return texts.join(lists, "at").select("at", F.explode(F.transform("found", filled)).alias("one")).select("at", "one.*")


def _compare(stretches: DataFrame, length: int) -> DataFrame:
    """(at, first, last) of repeated bytes among stretches; a task sees all stretches of a gram together."""
    stretches = stretches.select("gram", "at", "start", "place", "piece").repartition("gram").sortWithinPartitions("gram")

    def found(rows: list[tuple]) -> pa.RecordBatch:
        _, at, start, place, pieces = zip(*rows)
        sizes = np.array([len(p) for p in pieces])
        stretch, offset = repeated_runs(np.frombuffer(b"".join(pieces), np.uint8), sizes, np.array(place, np.int64), length)
        head = np.r_[True, (stretch[1:] != stretch[:-1]) | (offset[1:] != offset[:-1] + 1)][:len(stretch)]
        tail = np.r_[head[1:], True][:len(stretch)]
        begins = np.array(start, np.int64)
        first, last = begins[stretch[head]] + offset[head], begins[stretch[tail]] + offset[tail] + length
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (np.array(at, np.int64)[stretch[head]], first, last)], ["at", "first", "last"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held >= CHUNK and row[0] != rows[-1][0]:
                    yield found(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[-1])
        if rows:
            yield found(rows)

    return stretches.mapInArrow(run, "at bigint, first bigint, last bigint")


def _compare_apart(stretches: DataFrame, length: int) -> DataFrame:
    """As ``_compare``, for grams with too many stretches for one task: each run is a row of its own."""

    def run(i: Column) -> Column:
        return F.struct(i.alias("i"), F.sha2(F.substring(F.col("piece"), i + 1, F.lit(length)), 256).alias("run"))

    runs = stretches.select(
        "at", "start", "place", F.explode(F.transform(F.sequence(F.lit(0), F.length("piece") - length), run)).alias("r")
    ).select("at", (F.col("start") + F.col("r.i")).cast("long").alias("first"), (F.col("place") + F.col("r.i")).alias("place"), "r.run")
    earliest = runs.groupBy("run").agg(F.min("place").alias("earliest"))
    return runs.join(earliest, "run").where("place > earliest").select("at", "first", (F.col("first") + length).alias("last"))


def _cut(raw: bytes, spans: list[dict] | None) -> dict:
    """The bytes outside all ``spans``, and the spans with overlapping and touching ones joined."""
    found: list[list[int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans or []):
        if found and first <= found[-1][1]:
            found[-1][1] = max(found[-1][1], last)
        else:
            found.append([first, last])
    ends = [0, *(end for span in found for end in span), len(raw)]
    return {"kept": b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2])), "spans": [{"first": a, "last": b} for a, b in found]}


_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
_CUT_TYPES = pa.struct([("kept", pa.binary()), ("spans", _SPANS)]), "struct<kept: binary, spans: array<struct<first: bigint, last: bigint>>>"


def cut_repeats(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 100, gram: int = GRAM,
    batches: int = BATCHES, together: int = TOGETHER,
) -> DataFrame:
    """For each document: ``doc_id``, ``n_bytes``, the ``kept`` bytes and the ``spans`` (first, last) cut out.

    A byte goes if it lies in ``length`` bytes that also start earlier: in a document with a smaller id, or before in
    the same one.  Bytes are those of UTF-8; matches don't cross documents, and are judged on the texts as given.
    Null texts count as empty.  Documents without an id come last; of rows with one id, any may come first, so one of
    several repeated rows keeps its text.  Other columns are not read.
    """
    work = Workspace(documents.sparkSession, "repeated-text", "zstd")
    texts, parts = _numbered(documents, doc_id, text, work)
    index = SuffixArrays(work)
    for batch in range(batches):
        first, last = (parts * b // batches << 40 for b in (batch, batch + 1))
        index.add(_suffixes(texts.where((F.col("at") >= first) & (F.col("at") < last)), length, gram))
    matches = work.keep(index.matches().withColumn("place", F.col("at") + F.col("start")))
    index.drop()

    # A stretch that occurs before goes whole.  First occurrences are compared with others that have the same anchor.
    same = ["gram", "content", "size"]  # two hashes of 64 bits
    first = work.keep(matches.groupBy(*same).agg(*(F.min(c).alias(c) for c in ("place", "at"))))  # at grows with place
    copies = matches.join(first.select(*same, F.col("place").alias("earliest")).hint("shuffle_hash"), same).where("place > earliest")
    spans = copies.select("at", F.col("start").cast("long").alias("first"), (F.col("start") + F.col("size")).cast("long").alias("last"))
    several = first.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    rivals = first.join(several, "gram").select("gram", "at", (F.col("place") - F.col("at")).cast("int").alias("start"), "size", "place", "n")
    rivals = work.keep(_with_text(texts, rivals))
    spans = spans.union(_compare(rivals.where(F.col("n") <= together), length))
    spans = spans.union(_compare_apart(rivals.where(F.col("n") > together), length))
    spans = work.keep(spans.groupBy("at").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    work.drop(matches, first, rivals)
    cut = per_value(lambda: _cut, *_CUT_TYPES)
    done = texts.join(spans, "at", "left").select("doc_id", F.length("text").cast("long").alias("n_bytes"), cut(F.col("text"), F.col("spans")).alias("cut"))
    return done.select("doc_id", "n_bytes", "cut.kept", "cut.spans")
