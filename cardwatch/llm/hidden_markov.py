"""Scores texts with a hidden Markov language model and with word frequencies."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import Workspace
from cardwatch.llm.text import utf8, words

STATES = 8
#: Commonest words with a symbol of their own.
SYMBOLS = 20_000
#: Commonest words whose counts each task holds; rarer ones are joined with the full table of counts.
HELD_WORDS = 200_000
#: Symbols that the other words share, by their last letters.
CLASSES = 64
#: Whole texts from which the passes over all texts start.
FIRST_TEXTS = 400
#: The training texts are dealt into so many parts; the model is updated after each.
PARTS = 4
#: Training ends when a pass over all texts raises the log10 likelihood by less than this a token.
LEAST_GAIN = 4e-4
SEGMENT = 64


def _class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % CLASSES


@dataclass
class Vocabulary:
    """The commonest words by falling count.  Symbols: the first words, the classes, the end of a text."""

    rank: dict[bytes, int]
    counts: np.ndarray

    def __post_init__(self) -> None:
        self.own = min(SYMBOLS, len(self.rank))
        self.symbol = np.array([r if r < self.own else self.own + _class(w) for w, r in self.rank.items()], np.int32)
        self.end = self.own + CLASSES
        self.size = self.end + 1

    def ranks(self, text: list[bytes]) -> np.ndarray:
        rank = self.rank
        return np.array([rank.get(word, -1) for word in text], np.int64)

    def symbols(self, text: list[bytes], ranks: np.ndarray) -> np.ndarray:
        out = np.empty(len(text) + 1, np.int32)
        out[-1] = self.end
        if len(text):
            if len(self.symbol):
                out[:-1] = self.symbol[ranks]
            for at in np.flatnonzero(ranks < 0):
                out[at] = self.own + _class(text[at])
        return out


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # by state
    move: np.ndarray  # from state, to state
    emit: np.ndarray  # by symbol, state

    @classmethod
    def fresh(cls, states: int, frequency: np.ndarray, seed: int = 7) -> HiddenMarkovModel:
        """States that tend to stay, each with the overall frequencies slightly disturbed."""
        emit = frequency[:, None] * np.random.default_rng(seed).uniform(0.5, 1.5, (len(frequency), states))
        move = np.full((states, states), 0.1 / max(1, states - 1))
        np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(0))

    def expected(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Baum-Welch counts (start, move, emit) and log10 likelihood of segments, one in each row; symbol -1 fills up short ones."""
        symbols = np.ascontiguousarray(symbols.T)
        real = symbols >= 0
        # By state, step, segment; the last entry of the table is for symbol -1.
        emit = np.append(self.emit.T, np.ones((len(self.start), 1)), 1).astype(np.float32)[:, symbols]
        move = self.move.astype(np.float32)
        ahead, scale = np.empty_like(emit), np.empty(symbols.shape, np.float32)
        state = np.repeat(self.start.astype(np.float32)[:, None], symbols.shape[1], 1)
        for t in range(len(symbols)):
            state = (move.T @ state if t else state) * emit[:, t]
            scale[t] = state.sum(0)
            state /= scale[t]
            ahead[:, t] = state
        back = np.ones_like(emit)
        after = emit  # becomes the probability of all that follows a move, by its target
        for t in range(len(symbols) - 1, -1, -1):
            after[:, t] *= back[:, t] / scale[t]
            if t:
                back[:, t - 1] = move @ after[:, t]
        after *= real
        moved = self.move * (ahead[:, :-1].reshape(len(move), -1) @ after[:, 1:].reshape(len(move), -1).T)
        share = np.multiply(ahead, back, out=ahead)
        seen = np.where(real, symbols, len(self.emit)).ravel()
        emitted = np.stack([np.bincount(seen, of_state.ravel(), len(self.emit) + 1)[:-1] for of_state in share], 1)
        return (share[:, 0] * real[0]).sum(1), moved, emitted, float(np.log10(scale, dtype=np.float64).sum(where=real))

    @classmethod
    def of(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, frequency: np.ndarray) -> HiddenMarkovModel:
        """The model that fits the counts; each state also gets ten tokens spread by overall frequency."""
        emit, move, start = emit + 10 * frequency[:, None], move + 0.1, start + 0.1
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def log_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each whole text, by the scaled forward recursion over all texts side by side."""
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        begin = (np.cumsum(sizes) - sizes)[order]
        flat, longest_first = np.concatenate(texts), sizes[order]
        total = np.zeros(len(texts))
        state = np.broadcast_to(self.start, (len(texts), len(self.start)))
        for t in range(longest_first[0]):
            active = int(np.searchsorted(-longest_first, -t, "left"))
            state = (state[:active] @ self.move if t else state[:active]) * self.emit[flat[begin[:active] + t]]
            scale = state.sum(1)
            total[:active] += np.log10(scale)
            state = state / scale[:, None]
        out = np.empty(len(texts))
        out[order] = total
        return out


def _segments(texts: Iterable[np.ndarray]) -> np.ndarray:
    """Texts cut into rows of ``SEGMENT`` symbols; the rest of a row is -1."""
    rows = []
    for text in texts:
        block = np.full((-(-len(text) // SEGMENT), SEGMENT), -1, np.int32)
        block.flat[:len(text)] = text
        rows.append(block)
    return np.concatenate(rows)


def _add_up(model: HiddenMarkovModel, rows: np.ndarray) -> list:
    """What ``expected`` gives for any number of segments, a bounded number at a time."""
    parts = [model.expected(rows[low:low + 1_024]) for low in range(0, len(rows), 1_024)]
    return [sum(values) for values in zip(*parts)]


def _count_words(texts: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "times"])

        for batch in batches:
            for raw in batch.column(0).to_pylist():
                seen.update(words(raw))
            if len(seen) > 500_000:
                yield out()
                seen.clear()
        yield out()

    return texts.select("text").mapInArrow(run, "word binary, times bigint").groupBy("word").agg(F.sum("times").alias("times"))


def _train(work: Workspace, texts: DataFrame, vocabulary, frequency: np.ndarray, states: int) -> HiddenMarkovModel:
    """Baum-Welch passes over all texts, whose counts Spark adds up, until the likelihood hardly rises.

    The model is updated after each part of the texts, from that part's new counts and the last ones of the others, so
    a pass gains what two or three passes with one update each would.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, made = vocabulary.value, TaskContext.get().partitionId()
        for batch in batches:
            split = map(words, batch.column(1).to_pylist())
            encoded = [held.symbols(t, held.ranks(t)).astype(np.uint16).tobytes() for t in split]
            part = pa.array((made + np.arange(len(encoded))) % PARTS, pa.int32())
            made += len(encoded)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(encoded, pa.binary()), part], ["id", "symbols", "part"])

    def segments(column) -> np.ndarray:
        return _segments(np.frombuffer(raw, np.uint16) for raw in column.to_pylist())

    size = vocabulary.value.size
    encoded = work.keep(texts.select("id", "text").mapInArrow(encode, "id bigint, symbols binary, part int"), "part")
    model = HiddenMarkovModel.fresh(states, frequency)
    first = encoded.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(FIRST_TEXTS).select("symbols").toArrow().column(0)
    if not len(first):
        return model
    sample = segments(first)
    for _ in range(25):
        model = HiddenMarkovModel.of(*_add_up(model, sample)[:3], frequency)
    columns = [f"s{k}" for k in range(states)]

    def counts(part: int) -> np.ndarray:
        """Rows: the symbols' counts, then one of moves for each state, the starts, the likelihood and the tokens."""
        shared = work.spark.sparkContext.broadcast(model)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    found = _add_up(shared.value, segments(batch.column(0)))
                    total = [a + b for a, b in zip(total, found)] if total else found
            if total:
                start, move, emit, likelihood = total
                table = np.concatenate([emit, move, start[None], np.full((1, states), likelihood), np.full((1, states), emit.sum())])
                used = np.flatnonzero(table.any(1))
                yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(column) for column in table[used].T)], ["at", *columns])

        found = (
            encoded.where(F.col("part") == part).select("symbols").mapInArrow(run, "at bigint, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("at").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()  # a row for each symbol
        )
        shared.destroy()
        table = np.zeros((size + states + 3, states))
        table[found.column(0).to_numpy()] = np.stack([found.column(c).to_numpy() for c in columns], 1)
        return table

    latest: dict[int, np.ndarray] = {}
    before = -np.inf
    while True:
        for part in range(PARTS):
            latest[part] = counts(part)
            table = sum(latest.values())
            model = HiddenMarkovModel.of(table[-3], table[size:-3], table[:size], frequency)
        likelihood = table[-2, 0] / table[-1, 0]
        if likelihood - before < LEAST_GAIN:
            work.drop(encoded)
            return model
        before = likelihood


def score_texts(documents: DataFrame, training: Column, *, doc_id: str = "doc_id", text: str = "text", states: int = STATES) -> DataFrame:
    """Log10 probabilities of each whole text, learnt from the rows where ``training`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens, base_score (each
    token by its smoothed frequency) and score.  The hidden Markov model gives the probability of the text's
    sequence of symbols; a word that shares a symbol adds its share of that symbol, so the probabilities of all
    texts over known words and one unknown word for each class add up to one.  Counts cover all training rows and
    stay distributed: tasks hold only the ``HELD_WORDS`` commonest words, the rest is joined.

    A null text is empty and is one token.  Repeated rows count and are scored each.  Without training rows, every
    token is unknown and ``train_tokens`` is 0.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "hidden-markov")
    source = documents.select(F.col(doc_id).cast("long").alias("id"), utf8(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    train = source.where("training")
    counts = work.keep(_count_words(train))
    ends = train.count()
    top = counts.orderBy(F.desc("times"), "word").limit(HELD_WORDS).toArrow()
    vocabulary = Vocabulary({w: r for r, w in enumerate(top.column(0).to_pylist())}, top.column(1).to_numpy())
    in_class = F.crc32(F.expr("substring(word, -3)")) % CLASSES
    sums = counts.groupBy(in_class.alias("class")).agg(F.sum("times"), F.count("*")).collect()
    n, distinct = ends + sum(r[1] for r in sums), (ends > 0) + sum(r[2] for r in sums)
    # Of each class: smoothed tokens of words without a symbol of their own, with half a token for unknown words.
    weight = np.full(CLASSES, 0.5)
    for r in sums:
        weight[r[0]] += r[1] + 0.5 * r[2]
    for word, rank in vocabulary.rank.items():
        if rank < vocabulary.own:
            weight[_class(word)] -= vocabulary.counts[rank] + 0.5
    frequency = np.concatenate([vocabulary.counts[:vocabulary.own] + 0.5, weight, [ends + 0.5]])
    shared = spark.sparkContext.broadcast(vocabulary)
    model = spark.sparkContext.broadcast(_train(work, train, shared, frequency / frequency.sum(), states))
    log_all, log_class = float(np.log10(n + 0.5 * (distinct + 1))), np.log10(weight)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, made = shared.value, TaskContext.get().partitionId() << 33
        log_count = np.log10(held.counts + 0.5)
        within = np.where(held.symbol < held.own, 0.0, log_count - log_class[np.clip(held.symbol - held.own, 0, CLASSES - 1)]) if len(held.counts) else log_count
        for batch in batches:
            split = [words(raw) for raw in batch.column(1).to_pylist()]
            ranks = [held.ranks(t) for t in split]
            if not split:
                continue
            score = model.value.log_likelihood([held.symbols(t, r) for t, r in zip(split, ranks)])
            base = np.array([log_count[r[r >= 0]].sum() for r in ranks]) + np.log10(ends + 0.5)
            score += [within[r[r >= 0]].sum() for r in ranks]
            size = np.array([len(t) + 1 for t in split])
            known = np.array([(r >= 0).sum() for r in ranks]) + (ends > 0)
            rare = [list(Counter(t[at] for at in np.flatnonzero(r < 0)).items()) for t, r in zip(split, ranks)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(made + np.arange(len(split))), batch.column(0), pa.array(size), pa.array(known), pa.array(base - size * log_all), pa.array(score),
                 pa.array([[{"word": w, "times": c} for w, c in found] for found in rare], pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))],
                ["row", "id", "n_tokens", "n_known", "base_score", "score", "rare"],
            )
            made += len(split)

    numbers = ("n_tokens", "n_known", "base_score", "score")
    scored = work.keep(source.select("id", "text").mapInArrow(
        run, "row bigint, id bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<struct<word:binary,times:bigint>>",
    ))
    # The words that tasks do not hold: none is common, so no key of this join is large.
    rare = scored.select("row", F.inline("rare").alias("word", "tokens")).join(counts, "word", "left")
    log_rare = F.log10(F.coalesce("times", F.lit(0)) + 0.5)
    of_class = F.element_at(F.array(*(F.lit(float(v)) for v in log_class)), (in_class + 1).cast("int"))
    added = rare.select(
        "row", F.lit(None).cast("long").alias("id"), F.lit(0).cast("long").alias("n_tokens"),
        F.when(F.col("times").isNotNull(), F.col("tokens")).otherwise(0).alias("n_known"),
        (F.col("tokens") * log_rare).alias("base_score"), (F.col("tokens") * (log_rare - of_class)).alias("score"),
    )
    result = work.keep(
        scored.select("row", "id", *numbers).union(added).groupBy("row").agg(F.max("id").alias("doc_id"), *(F.sum(c).alias(c) for c in numbers))
        .select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
    )
    work.drop(counts, scored)
    return result
