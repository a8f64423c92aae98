import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.llm import decontamination, language, secret_scan, toxicity


def _brute_hits(items, document, window):
    hit, found = set(), set()
    for item, words in items:
        size = min(window, len(words))
        runs = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if size else set()
        for k in range(len(document) - size + 1):
            if tuple(document[k:k + size]) in runs:
                hit |= set(range(k, k + size))
                found.add(item)
    return hit, found


_words = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@settings(max_examples=300, deadline=None)
@given(st.lists(_words, max_size=5), st.lists(st.sampled_from([b"a", b"b", b"c", b"z"]), max_size=40))
def test_automaton_finds_each_window(items, document):
    items = list(enumerate(items))
    spans, found = decontamination.ItemAutomaton(items, window=4).find(document)
    hit, expected = _brute_hits(items, document, 4)
    assert {k for first, last in spans for k in range(first, last)} == hit
    assert found == expected
    assert sum(last - first for first, last in spans) == len(hit)


def test_passages_are_cut_in_one_or_many_blocks(spark):
    item = " ".join(f"q{k}" for k in range(12))
    documents = spark.createDataFrame(
        [(1, f"Before, that. {item.upper()}! After"), (2, "clean  text "), (3, None), (4, item), (5, "")], "doc_id long, text string",
    ).selectExpr("*", "1 AS contamination")
    items = spark.createDataFrame([(1, item), (2, None), (None, "zz yy"), (3, " ".join(f"r{k}" for k in range(11)))], "item_id long, text string")
    for block in (5, 1_000):
        kept = decontamination.remove_contamination(documents, items, block_words=block, max_coverage=0.9).collect()
        assert {r.doc_id: r.text for r in kept} == {1: "Before, that. \n! After", 2: "clean  text ", 3: None, 5: ""}
    assert decontamination.mark_contamination(documents, items.limit(0)).where("contamination.n_hit > 0").count() == 0


def test_texts_are_searched_and_changed_in_one_python_step(spark):
    """Each further step of a task takes a Python process of its own, which keeps its memory."""
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    for changed in (decontamination.remove_contamination(documents, items), secret_scan.redact_secrets(documents)):
        assert changed._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


# made-up credentials for the test
_PARTS = ["token", "PASSWORD", "api_key", "apikey", ": ", "=", '"', "'", " ", "abcdef123456", "AKIA", "ABCDEFGH12345678", "deadbeefdeadbeef", "é", "\n", "short"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(_PARTS), max_size=14).map("".join))
def test_secrets_equal_plain_matching(text):
    rules = secret_scan.BASE_RULES
    automaton = secret_scan.SignAutomaton([r.sign for r in rules])
    found = secret_scan.find_secrets(text.encode(), automaton, [(r.kind, re.compile(r.pattern), r.least) for r in rules])
    expected = []
    for number, (kind, pattern, group, least) in enumerate([
        ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16),
    ]):
        expected += [(m.start(), number, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    assert [(s["first"], s["last"], s["kind"]) for s in found] == [(a, b, k) for a, _, b, k in sorted(expected)]


def test_secrets_are_replaced_by_their_kind(spark):
    rows = [(1, "é token=abcdefghijklmnop end"), (2, "clean"), (3, None), (4, "")]
    kept = secret_scan.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.text for r in kept] == ["é [assign] end", "clean", None, ""]


def test_nothing_of_a_private_key_is_left(spark):
    # The keys are made up for the test: random base64 between the usual lines.
    rng = random.Random(3)
    lines = ["".join(rng.choices("ABCDEFGHabcdefgh01234567+/", k=k)) for k in (64, 64, 64, 7)]
    begin, end, head = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n"
    keys = ["\n".join([begin, *lines, end]), "\\n".join([begin, *lines, end]), "\r\n".join([begin, *lines]), f"{begin}\n{head}\n" + "\n".join(lines), begin]
    rows = [(i, f"before {key}\n. after") for i, key in enumerate([*keys, keys[2] + "\n.\n" + keys[0]])]
    kept = secret_scan.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in kept] == ["before [private_key]\n. after"] * 5 + ["before [private_key]\n.\n[private_key]\n. after"]


def test_passwords_in_addresses_without_a_user_or_of_any_length(spark):
    # The passwords are made up for the test.
    rows = [(1, "redis://:madeup@host"), (2, f"https://{'u' * 300}:{'p.' * 900}@host/x"), (3, "http://host:80/a@b")]
    kept = secret_scan.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in kept] == ["redis[address]host", "https[address]host/x", "http://host:80/a@b"]


def test_nearest_examples_are_exact():
    rng = random.Random(5)
    vocabulary = [f"t{k}".encode() for k in range(30)]
    examples = [(i, rng.randrange(2), {rng.randrange(30): rng.randrange(1, 4) for _ in range(rng.randrange(1, 6))}) for i in range(2_000)]
    index = toxicity.ExampleIndex(vocabulary, examples)
    by_id = {i: dict(zip(*index.vector(c))) for i, _, c in examples}
    for _ in range(50):
        query = {rng.randrange(30): 1 for _ in range(4)}
        vector = dict(zip(*index.vector(query)))
        every = sorted((sum(w * other.get(t, 0) for t, w in vector.items()) for other in by_id.values()), reverse=True)
        assert abs(index.nearest(query)[1] - every[:index.neighbours]).max() < 1e-9


def test_toxic_words_are_learnt(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices([f"w{k}" for k in range(50)], k=30)) + (" nasty vile" if i % 4 == 0 else "")) for i in range(400)]
    documents = spark.createDataFrame([*rows, (1_000, None), (1_001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents, toxicity.fit_examples(documents, labels)).select("doc_id", "toxicity.score").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0 and r.doc_id < 1_000) for r in scored)
    nothing = toxicity.fit_examples(documents, labels.limit(0))
    assert nothing.score(b"any text") == (0.5, [])


def test_languages_by_words_and_by_letters(spark):
    rows = [(1, "the cat sat on the mat and the dog ran", "en"), (2, "der hund und die katze sind auf der matte", "de"), (3, None, "de"), (4, "x", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "THE DOG"), (2, "katzen hunde"), (3, "12 ½ !"), (4, None), (5, "")], "id long, text string")
    found = [r.language.code for r in language.identify_language(asked, model).orderBy("id").collect()]
    assert found == ["en", "de", "und", "und", "und"]
