"""Tells a text's language from word frequencies, and from ever shorter character n-grams for unseen words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.text import per_value

#: Labelled texts of each language to learn from at most (give or take the spread of a hash sample).
MAX_TEXTS = 500
#: Words, and n-grams of each length, kept for each language.
MAX_KEYS = 20_000
LONGEST_GRAM = 5
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")


def _grams(word: str, size: int) -> list[str]:
    """The word's n-grams with its ends marked; a leading tab tells them from words."""
    marked = f"<{word}>"
    return ["\t" + marked[at:at + size] for at in range(len(marked) - size + 1)]


class LanguageModel:
    """Log frequency of each word and character n-gram in each language."""

    def __init__(self, counts: Iterable[tuple[str, str, int]]):
        """``counts``: language, word or n-gram (marked by a leading tab), count."""
        rows = list(counts)
        self.languages = sorted({language for language, _, _ in rows})
        place = {language: at for at, language in enumerate(self.languages)}
        self.known: dict[str, int] = {}  # to a row of the table
        for _, key, _ in rows:
            self.known.setdefault(key, len(self.known))
        self.logs = np.zeros((len(self.known), len(place)))
        for language, key, count in rows:
            self.logs[self.known[key], place[language]] += count
        # words and each length of n-grams have their own totals
        kind = np.array([len(key) if key[0] == "\t" else 0 for key in self.known])
        for one in set(kind.tolist()):
            part = self.logs[kind == one]
            self.logs[kind == one] = np.log((part + 0.1) / (part.sum(0) + 1))
        self.places: dict[str, int] = {}
        self.table = np.zeros((200_000, len(place)))

    def word_score(self, word: str) -> np.ndarray:
        """Log frequencies of a known word, or else the mean of its longest known n-grams."""
        known = self.known
        at = known.get(word)
        if at is not None:
            return self.logs[at]
        for size in range(LONGEST_GRAM, 0, -1):
            grams = [known[g] for g in _grams(word, size) if g in known]
            if grams:
                return self.logs[grams].sum(0) / len(grams)
        return self.logs[:0].sum(0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` for texts without a letter."""
        split = _WORD.findall(text.lower()) if text else []
        if not self.languages or not any(any(map(str.isalpha, word)) for word in split):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, len(split), 100_000):
            part = split[at:at + 100_000]
            if len(self.places) + len(part) > len(self.table):
                self.places.clear()
            places = self.places
            for word in [word for word in set(part) if word not in places]:
                self.table[len(places)] = self.word_score(word)
                places[word] = len(places)
            total += self.table[np.fromiter(map(places.__getitem__, part), int, len(part))].sum(0, dtype=float)
        chance = np.exp(total - total.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum())


def fit_languages(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", max_texts: int = MAX_TEXTS,
) -> LanguageModel:
    """Learns from texts with a language, at most about ``max_texts`` of each, chosen by a hash of the id.

    The model keeps the ``MAX_KEYS`` commonest words and n-grams of each length for each language.  Rows with a null text or language are left out; without any rows, every text is ``und``.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL")
    counts = rows.groupBy("lang").agg((F.lit(max_texts) / F.count("*")).alias("share"))
    sample = rows.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for language, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(language, Counter()).update(_WORD.findall((value or "").lower()))
            for language, seen in found.items():
                every = Counter(seen)
                for word, times in seen.items():
                    for size in range(1, LONGEST_GRAM + 1):
                        for gram in _grams(word, size):
                            every[gram] += times
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(every)), pa.array(list(every)), pa.array(list(every.values()), pa.int64())],
                    ["lang", "key", "times"],
                )

    seen = sample.select("lang", "text").mapInArrow(count, "lang string, key string, times bigint").groupBy("lang", "key").agg(F.sum("times").alias("times"))
    kind = F.when(F.col("key").startswith("\t"), F.length("key")).otherwise(0)
    rank = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("times"), "key"))
    best = seen.withColumn("kind", kind).withColumn("rank", rank).where(F.col("rank") <= MAX_KEYS)
    table = best.select("lang", "key", "times").toArrow()
    return LanguageModel(zip(*(column.to_pylist() for column in table.columns)))


def identify_language(documents: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """``documents`` with a column ``language``: the code and its probability, from the whole text.

    Nothing is shuffled.  Null texts and texts without a letter are ``und`` with probability 0; a column already
    named ``language`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        predict = shared.value.predict
        return lambda value: dict(zip(("code", "score"), predict(value)))

    return documents.withColumn("language", per_value(make, pa.struct([("code", pa.string()), ("score", pa.float64())]), "struct<code:string,score:double>")(F.col(text)))
