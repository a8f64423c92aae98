import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.llm import hamming_search, jobs, warc
from cardwatch.llm.hidden_markov import HiddenMarkovModel, score_texts
from cardwatch.llm.html_text import html_to_text, render_pages
from cardwatch.llm.packing import CachedTokenizer, pack_documents

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")


@needs_tokenizer
def test_cached_tokens_equal_direct_ones():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, cached, rng = Tokenizer.from_file(path), CachedTokenizer(path), random.Random(2)
    parts = [" ", " ", "  ", "\n", "\t", "word", "it's", "é", "12", "!", " ", "\x1c", " ", "日本", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4_000)]
    for text, ids in zip(texts, cached.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


@needs_tokenizer
def test_packing_is_a_round_trip_without_padding(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "gamma"], k=rng.choice([0, 3, 200, 900, 5_000])))) for i in range(60)] + [(99, None)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path).collect()
    encoder, documents, sequences = CachedTokenizer(path), defaultdict(bytes), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(documents[p.doc_id])
        documents[p.doc_id] += p.ids
    assert documents == {i: encoder.encode([text or ""])[0] + bytes(4) for i, text in rows}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
    assert all(size <= 1_024 and size & (size - 1) == 0 for size in sequences.values())


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = HiddenMarkovModel(*(a / a.sum(axis, keepdims=True) for a, axis in ((rng.random(2), 0), (rng.random((2, 2)), 1), (rng.random((3, 2)), 0))))
    texts = [np.array(t) for t in ([0, 2, 1, 1], [2], [1, 0])]
    for text, found in zip(texts, model.log_likelihood(texts)):
        total = 0.0
        for path in np.ndindex(*(2,) * len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for a, b, symbol in zip(path, path[1:], text[1:]):
                p *= model.move[a, b] * model.emit[symbol, b]
            total += p
        assert math.isclose(found, math.log10(total))


def test_base_scores_and_a_better_model(spark):
    rng = random.Random(6)
    kinds = [[f"{k}{n}" for n in range(40)] for k in "ab"]  # each text keeps to the words of one kind
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=50))) for i in range(200)] + [(200, None), (201, "never seen"), (202, "")]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 150).collect()
    seen = Counter(w for i, t in rows if i < 150 for w in [*t.split(), None])
    n, v = sum(seen.values()), len(seen)
    for r in scored:
        tokens = [*(dict(rows)[r.doc_id] or "").split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in seen for t in tokens), n)
        assert math.isclose(r.base_score, sum(math.log10((seen[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens))
    unseen = [r for r in scored if 150 <= r.doc_id < 200]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 10 * len(unseen)


def test_words_late_in_texts_shape_the_states(spark):
    rng = random.Random(9)
    kinds = [[f"{k}{n}" for n in range(40)] for k in "ab"]
    late = [" ".join(rng.choices(kinds[i % 2], k=100)) for i in range(240)]
    rows = [(i, "x" * 4_000 + " " + text if i < 200 else text) for i, text in enumerate(late)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 200).where("doc_id >= 200").collect()
    base = -100 * math.log10(80)  # each word alike
    assert all(r.score > base + 20 for r in scored)


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(8)
    codes = [(i, rng.getrandbits(64) - (1 << 63)) for i in range(300)]
    codes += [(300 + i, codes[i % 3][1] ^ (1 << rng.randrange(60))) for i in range(60)] + [(400 + i, 12345) for i in range(40)]
    frame = spark.createDataFrame(codes, "id long, code long")
    found = defaultdict(list)
    for r in hamming_search.nearest_codes(frame, frame.where("id % 50 = 0"), 5).collect():
        found[r.query_id].append((r.rank, r.distance, r.neighbour_id))
    for i, code in codes:
        if i % 50 == 0:
            every = sorted((bin((code ^ other) & (1 << 64) - 1).count("1"), j) for j, other in codes if j != i)
            assert sorted(found[i]) == [(rank, *pair) for rank, pair in enumerate(every[:5], 1)]


def test_neighbours_come_from_all_blocks_and_only_the_nearest_are_rows(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "BLOCK", 100)
    monkeypatch.setattr(hamming_search, "ASKED", 3)
    rng = random.Random(4)
    codes = {i: rng.getrandbits(64) - (1 << 63) for i in range(700)}
    frame = spark.createDataFrame(list(codes.items()), "id long, code long")
    got = {(r.query_id, r.rank): (r.distance, r.neighbour_id) for r in hamming_search.nearest_codes(frame, frame.where("id % 100 = 0"), 4).collect()}
    for i in range(0, 700, 100):
        every = sorted((bin((codes[i] ^ other) & (1 << 64) - 1).count("1"), j) for j, other in codes.items() if j != i)
        assert [got[i, rank] for rank in range(1, 5)] == every[:4]
    assert len(got) == 28


def test_neighbours_of_few_or_no_codes(spark):
    few = spark.createDataFrame([(1, 0), (2, -1), (3, 0)], "id long, code long")
    rows = hamming_search.nearest_codes(few, few.where("id = 1")).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 3, 0), (1, 2, 2, 64)]
    assert hamming_search.nearest_codes(few.where("false"), few.where("false")).count() == 0


def test_layout_of_lists_tables_and_hidden_parts(spark):
    page = (
        "<title>no</title><p>One <b>two</b>\n three<p hidden>no<ul><li>a<li>b<ol start=3><li>x</ol></ul>"
        "<table><tr><th>Name<td>n<tr><td>Al<td>10<br>11</table><div style='display: none'>no</div><pre>  k\n   l</pre>end<br>z"
    )
    assert html_to_text(page) == "One two three\n\n- a\n- b\n  3. x\n\nName  n\nAl    10\n      11\n\n  k\n   l\n\nend\nz"
    html_to_text("<table><tr><td>" * 3_000 + "deep" + "<div>" * 3_000)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<p>a & b &lt;"), (4, "</p></table><")], "page_id long, html string")
    assert [r.text for r in render_pages(rows).collect()][:3] == [None, "", "a & b <"]


def test_no_visible_word_of_a_table_is_lost():
    assert html_to_text("<table><tr><form><td>text</td></form></tr></table>") == "text"
    assert html_to_text("<div>a<table>b<colgroup><col><tr>c<td>1</td><i>d</i><td>2<tbody><div>e<tr><td>3</table>f</div>").split() == ["abcd", "e", "1", "2", "3", "f"]
    assert html_to_text("<table><tr><td>1<td><table><tr>in<td>2</table></table>") == "1  in\n   2"
    rng = random.Random(12)
    tags = "table tbody thead tfoot tr td th caption colgroup form div b p li".split()
    for _ in range(2_000):
        parts = [f" w{k} " if rng.random() < 0.4 else f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>" for k in range(25)]
        assert sorted(re.findall(r"w\d+", html_to_text("<table>" + "".join(parts)))) == sorted(re.findall(r"w\d+", "".join(parts)))


def test_formulas_drawings_and_chosen_options_are_shown():
    assert html_to_text("<p>a <svg/>b <svg><path/><defs><text>no</text></defs><text>c</text><text><![CDATA[d]]></text></svg> e") == "a b c d e"
    assert html_to_text("<p>if <math><mi>x</mi><mspace/><mo>=</mo><mn>1</mn><annotation>no</annotation></math> then") == "if x=1 then"
    assert html_to_text("<svg><defs><path><p>after") == "after"
    assert html_to_text("by <select><option>no<option selected>air<option>no</select> or <select><option disabled>no<option>sea</select>.") == "by air or sea ."
    assert html_to_text("<select multiple><optgroup><option>a<option>b<optgroup><option>c</select>") == "a b c"


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_keep_equal_payloads_once(spark, scratch, compression):
    rows = [(i, "http://a/\r\nWARC-Type: x", "é" * 60 + str(i % 3)) for i in range(9)] + [(20, None, None), (21, "u", "short"), (22, "u", "short")]
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch + "/a", compression=compression)
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_pages(spark, scratch + "/a").collect()}
    repeats = {i: (121, "revisit", i % 3) if i > 2 else (121, "response", None) for i in range(9)}
    assert found == {**repeats, 20: (0, "response", None), 21: (5, "response", None), 22: (5, "response", None)}
    revisits = warc.read_warc(spark, scratch + "/a").where("record_type = 'revisit'")
    assert revisits.count() == 6
    assert "record_type" not in revisits._jdf.queryExecution().executedPlan().toString().split("Filter")[-1].split("BatchScan")[0].replace("isnotnull(record_type", "")


def test_archived_pages_take_less_room_than_their_payloads(spark, tmp_path):
    html = "<html><body>" + "<p>A paragraph of the page, much like the others.</p>" * 40
    pages = [(i, f"http://site.test/{i}", f"{html}{i}") for i in range(50)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    root = Path(config.checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("web-archive-*"))
    assert {r.record_type for r in jobs.archived_pages(spark, str(tmp_path)).collect()} == {"response"}
    folder, = set(root.glob("web-archive-*")) - before
    archives = [path for path in folder.iterdir() if path.name[0] != "."]
    assert archives and sum(path.stat().st_size for path in archives) < sum(len(p[2]) for p in pages) / 2
