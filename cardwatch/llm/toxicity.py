"""Scores texts for toxicity by their nearest labelled examples under TF-IDF cosine similarity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import per_value, terms, utf8

#: Labelled texts the index holds at most (give or take the spread of a hash sample).
MAX_EXAMPLES = 20_000
#: Terms at most, those that tell the labels apart best.
MAX_TERMS = 4_096
NEIGHBOURS = 25
BLOCK = 512


class ExampleIndex:
    """Inverted index of the examples' unit vectors in blocks, with each term's largest weight in each block.

    The query's product with those maxima bounds every similarity in a block, so blocks are read from the
    highest bound down until none can hold a nearer example than the kth found: the result is exact.
    """

    def __init__(self, vocabulary: list[bytes], examples: list[tuple[int, int, dict[int, int]]], neighbours: int = NEIGHBOURS):
        self.terms = {term: at for at, term in enumerate(vocabulary)}
        self.neighbours = neighbours
        seen = Counter(term for _, _, counts in examples for term in counts)
        self.idf = np.array([np.log(1 + len(examples) / (1 + seen[at])) for at in range(len(vocabulary))])
        # Examples with the same terms lie together, which keeps the bounds tight.
        held = sorted((e for e in examples if e[2]), key=lambda e: (sorted(e[2]), e[0]))
        self.ids = np.array([e[0] for e in held], np.int64)
        self.labels = np.array([e[1] for e in held], float)
        self.blocks = -(-len(held) // BLOCK)
        self.bound = np.zeros((len(vocabulary), self.blocks))
        postings: list[list[tuple[int, float]]] = [[] for _ in vocabulary]
        for at, (_, _, counts) in enumerate(held):
            for term, weight in zip(*self.vector(counts)):
                postings[term].append((at, weight))
                self.bound[term, at // BLOCK] = max(self.bound[term, at // BLOCK], weight)
        self.postings = [(np.array([at for at, _ in p], int), np.array([w for _, w in p])) for p in postings]
        self.starts = [np.searchsorted(at, np.arange(self.blocks + 1) * BLOCK) for at, _ in self.postings]
        without = [label for _, label, counts in examples if not counts]
        everyone = [label for _, label, _ in examples]
        self.rate = (sum(everyone) + 0.5) / (len(everyone) + 1)
        self.rate_without = (sum(without) + self.rate) / (len(without) + 1)
        self.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        self._calibrate(held)
        self.answers: dict[tuple, tuple[float, list[int]]] = {}

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        term = np.array(sorted(counts), int)
        weight = (1 + np.log([counts[t] for t in term])) * self.idf[term]
        return term, weight / np.linalg.norm(weight)

    def nearest(self, counts: dict[int, int], but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and similarities of the nearest examples, leaving out the one at ``but``."""
        term, weight = self.vector(counts)
        bounds = weight @ self.bound[term]
        found, similar = np.empty(0, int), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= (similar[-1] if len(similar) == self.neighbours else 0):
                break
            scores = np.zeros(BLOCK)
            for t, w in zip(term, weight):
                part = slice(self.starts[t][block], self.starts[t][block + 1])
                scores[self.postings[t][0][part] - block * BLOCK] += w * self.postings[t][1][part]
            if but // BLOCK == block:
                scores[but % BLOCK] = 0
            hit = np.flatnonzero(scores)
            found, similar = np.append(found, hit + block * BLOCK), np.append(similar, scores[hit])
            best = np.lexsort((found, -similar))[:self.neighbours]
            found, similar = found[best], similar[best]
        return found, similar

    def _vote(self, found: np.ndarray, similar: np.ndarray) -> float:
        # one part of the overall rate keeps the vote of a few far examples near it
        return float((self.labels[found] @ similar + 0.5 * self.rate) / (similar.sum() + 0.5))

    def _calibrate(self, held: list[tuple]) -> None:
        """Fits the rising step curve from each example's vote without itself to its label."""
        if len(set(self.labels)) < 2:
            return
        votes = np.array([self._vote(*self.nearest(counts, at)) for at, (_, _, counts) in enumerate(held)])
        order = np.argsort(votes, kind="stable")
        pools: list[list[float]] = []  # sum of labels, examples, lowest and highest vote
        for vote, label in zip(votes[order], self.labels[order]):
            pools.append([label, 1, vote, vote])
            while len(pools) > 1 and (pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1] or pools[-2][3] == pools[-1][2]):
                total, size, _, high = pools.pop()
                pools[-1] = [pools[-1][0] + total, pools[-1][1] + size, pools[-1][2], high]
        self.levels = (
            np.array([v for p in pools for v in p[2:]]), np.repeat([(p[0] + self.rate) / (p[1] + 1) for p in pools], 2),
        )

    def score(self, raw: bytes | None) -> tuple[float, list[int]]:
        """Chance that the text is toxic, and the ids of the examples that say so."""
        counts = Counter(map(self.terms.__getitem__, filter(self.terms.__contains__, terms(raw))))
        if not counts:
            return self.rate_without, []
        key = tuple(sorted(counts.items()))
        if key not in self.answers:
            if len(self.answers) > 5_000:
                self.answers.clear()
            found, similar = self.nearest(counts)
            self.answers[key] = float(np.interp(self._vote(found, similar), *self.levels)), self.ids[found].tolist()
        return self.answers[key]


def fit_examples(
    documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    max_examples: int = MAX_EXAMPLES, max_terms: int = MAX_TERMS,
) -> ExampleIndex:
    """An index of the labelled texts; of more than ``max_examples`` labels, a sample by a hash of the id.

    Terms are those whose presence depends on the label beyond chance (likelihood ratio).  Rows with a null id,
    label or text are left out.  Without labels, every text scores 0.5.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    share = min(1.0, max_examples / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = documents.select(F.col(doc_id).alias("id"), utf8(text).alias("text")).where("text IS NOT NULL")
    rows = texts.join(F.broadcast(sample), "id").select("id", "label", "text")  # at most max_examples ids

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for value, raw in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                seen[value > 0].update(set(terms(raw)))
                seen[value > 0][b""] += 1  # stands for the texts themselves
            found = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), pa.array([seen[1][t] for t in found], pa.int64()), pa.array([seen[0][t] for t in found], pa.int64())],
                ["term", "toxic", "clean"],
            )

    seen = rows.mapInArrow(count, "term binary, toxic bigint, clean bigint").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    seen = seen.where("toxic + clean >= 3")
    totals = seen.where(F.length("term") == 0).first()
    vocabulary: list[bytes] = []
    if totals:
        ratio, n = F.lit(0.0), totals["toxic"] + totals["clean"]
        for column in ("toxic", "clean"):
            for part, whole in ((F.col(column), F.col("toxic") + F.col("clean")), (totals[column] - F.col(column), n - F.col("toxic") - F.col("clean"))):
                ratio += F.when(part > 0, 2 * part * F.log(part * n / (whole * max(1, totals[column])))).otherwise(0.0)
        told = seen.where(F.length("term") > 0).select("term", ratio.alias("ratio")).where(F.col("ratio") > 2 * np.log(1 + seen.count()))
        vocabulary = [bytes(r[0]) for r in told.orderBy(F.desc("ratio"), "term").limit(max_terms).collect()]
    place = {term: at for at, term in enumerate(vocabulary)}

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(Counter(place[t] for t in terms(raw) if t in place).items()) for raw in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([[t for t, _ in f] for f in found], pa.list_(pa.int32())),
                 pa.array([[c for _, c in f] for f in found], pa.list_(pa.int32()))],
                ["id", "label", "terms", "counts"],
            )

    table = rows.withColumn("id", F.col("id").cast("long")).mapInArrow(vectors, "id bigint, label int, terms array<int>, counts array<int>").toArrow()
    examples = [(r["id"], int(r["label"] > 0), dict(zip(r["terms"], r["counts"]))) for r in table.to_pylist()]
    return ExampleIndex(vocabulary, examples)


def score_toxicity(documents: DataFrame, index: ExampleIndex, *, text: str = "text") -> DataFrame:
    """``documents`` with a column ``toxicity``: score from 0 to 1 and the ids of the nearest examples.

    Whole texts count and nothing is shuffled.  A text without any telling term, an empty or a null one gets the
    rate of toxic labels among such examples.  A column already named ``toxicity`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def make():
        score = shared.value.score
        return lambda raw: dict(zip(("score", "evidence"), score(raw)))

    kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])
    return documents.withColumn("toxicity", per_value(make, kind, "struct<score:double,evidence:array<bigint>>")(utf8(text)))
