"""Repeated passages against a plain search for every run."""

import random

import pyarrow as pa
import pytest

from cardwatch.llm import repeated_text


def plain_cut(texts, length):
    """(kept bytes, cut spans) of each text, by a table of all runs."""
    seen, out = set(), []
    for text in texts:
        hit = bytearray(len(text))
        for at in range(len(text) - length + 1):
            run = text[at:at + length]
            if run in seen:
                hit[at:at + length] = b"\1" * length
            seen.add(run)
        spans = []
        for at, h in enumerate(hit):
            if h and (not at or not hit[at - 1]):
                spans.append([at, at])
            if h:
                spans[-1][1] = at + 1
        out.append((bytes(b for b, h in zip(text, hit) if not h), [tuple(s) for s in spans]))
    return out


def made_up_texts(seed):
    """Random texts over few letters, with copies, shared passages and stretches of one letter."""
    draw = random.Random(seed)
    passage = "".join(draw.choices("abcd", k=60))
    texts = []
    for _ in range(40):
        parts = [draw.choice([passage[draw.randrange(20):], "a" * draw.randrange(70), "ab" * draw.randrange(30),
                              "".join(draw.choices("abé", k=draw.randrange(50)))]) for _ in range(draw.randrange(6))]
        texts.append("".join(parts))
    return texts + texts[:5]


@pytest.mark.parametrize("together", [20_000, 2])
def test_cut_repeats_equals_a_plain_search(spark, together):
    texts = made_up_texts(together)
    rows = [(i, t or None, "x") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, at string").repartition(3)
    got = repeated_text.cut_repeats(documents, length=20, gram=6, batches=3, together=together).collect()
    expected = plain_cut([t.encode() for t in texts], 20)
    assert len(got) == len(texts)
    for row in got:
        assert (bytes(row.kept), [tuple(s) for s in row.spans]) == expected[row.doc_id], row.doc_id
        assert row.n_bytes == len(texts[row.doc_id].encode())


def test_long_texts_are_hashed_in_parts(monkeypatch):
    texts = [b"x" * 3_700, b"", b"y" * 2_500]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([9_000, 50, 100])], ["text", "at"])
    monkeypatch.setattr(repeated_text, "CHUNK", 256)
    runs = [
        (int(p), int(s) + i) for data, *rows in repeated_text._texts(batch, 19) for n, p, s in zip(*rows) for i in range(n - 19)
    ]
    assert sorted(runs) == [(100, i) for i in range(2_481)] + [(9_000, i) for i in range(3_681)]


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    text = "a passage of more than twenty bytes"
    documents = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None), (3, "")], "doc_id long, text string")
    got = repeated_text.cut_repeats(documents, length=20, gram=6).collect()
    assert sorted((str(r.doc_id), len(r.kept), len(r.spans)) for r in got) == [
        ("1", 0, 1), ("1", len(text), 0), ("2", 0, 0), ("3", 0, 0), ("None", 0, 1)]
    assert repeated_text.cut_repeats(documents.limit(0), length=20).count() == 0
