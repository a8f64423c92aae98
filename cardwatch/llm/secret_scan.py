"""Finds credentials in texts: one automaton made from all rules reads every byte once."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as op
from re import _parser as regex_parser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import per_value, utf8


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` is taken left to right without overlaps, and a match counts when its group has ``least``
    bytes or more.  ``sign`` is what the automaton looks for: a pattern that each counting match contains.
    """

    kind: str
    pattern: bytes
    least: int
    sign: bytes


_NAME = rb"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"

BASE_RULES = (
    Rule("assign", _NAME + rb"([A-Za-z0-9+/_.=-]+)", 12, _NAME + rb"[A-Za-z0-9+/_.=-]"),
    Rule("access", rb"(AKIA[A-Z0-9]+)", 18, rb"AKIA[A-Z0-9]"),
    Rule("hex", rb"([0-9a-f]{16,})", 16, rb"[0-9a-f]{16}"),
)
# From the BEGIN line through the END line.  If that is missing: through header lines and long runs of base64, with up
# to two short runs after them.  Between runs stand white space, marks of quoted lines or breaks written as \n.
_BETWEEN = rb"(?:[\s\"'>#*|,]|\\+[nrt])"
_PRIVATE_KEY = (
    rb"(-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    rb"(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
    rb"|(?:(?:[\r\n]|\\+[nr])++[\x20\t>#*|]*+[A-Za-z][A-Za-z-]*+:\x20(?:[^\r\n\\]|\\(?![nr]))*+)*+"
    rb"(?:(?:" + _BETWEEN + rb"*+[A-Za-z0-9+/=]{16,}+)++(?:" + _BETWEEN + rb"++[A-Za-z0-9+/=]++){0,2})?))"
)
#: Formats that issuers publish: private keys, code-host and chat tokens, signed web tokens, passwords in addresses.
RULES = (
    *BASE_RULES,
    Rule("private_key", _PRIVATE_KEY, 1, rb"PRIVATE KEY-----"),
    Rule("code_host", rb"(gh[pousr]_[A-Za-z0-9]{36,})", 40, rb"gh[pousr]_[A-Za-z0-9]"),
    Rule("chat", rb"(xox[abprs]-[A-Za-z0-9-]{10,})", 15, rb"xox[abprs]-[A-Za-z0-9-]"),
    Rule("web_token", rb"(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})", 30, rb"\.eyJ[A-Za-z0-9_-]"),
    Rule("address", rb"(://[^\s/:@]*:[^\s/:@]+@)", 6, rb"://"),
)

_ALL_BYTES = frozenset(range(256))


class _Graph:
    """The rules' patterns as one nondeterministic graph of byte sets and empty moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def node(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, parts, start: int, any_case: bool = False) -> int:
        """Adds a parsed pattern after ``start`` and returns its last node."""
        for kind, value in parts:
            end = self.node()
            if kind is op.LITERAL or kind is op.IN or kind is op.ANY:
                self.moves[start].append((_byte_set(kind, value, any_case), end))
            elif kind is op.SUBPATTERN:
                _, switched_on, _, inner = value
                self.empty[self.add(inner, start, any_case or bool(switched_on & re.IGNORECASE))].append(end)
            elif kind is op.BRANCH:
                for choice in value[1]:
                    first = self.node()
                    self.empty[start].append(first)
                    self.empty[self.add(choice, first, any_case)].append(end)
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start, any_case)
                if most is op.MAXREPEAT:
                    loop = self.node()
                    self.empty[start].append(loop)
                    self.empty[self.add(inner, loop, any_case)].append(loop)
                    start = loop
                else:
                    for _ in range(most - least):
                        self.empty[start].append(end)
                        start = self.add(inner, start, any_case)
                self.empty[start].append(end)
            else:
                raise ValueError(f"a sign can't use {kind}")
            start = end
        return start

    def closure(self, nodes) -> frozenset[int]:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for node in self.empty[todo.pop()]:
                if node not in seen:
                    seen.add(node)
                    todo.append(node)
        return frozenset(seen)


def _byte_set(kind, value, any_case: bool) -> frozenset[int]:
    if kind is op.ANY:
        return _ALL_BYTES - {10}
    found: set[int] = set()
    negated = False
    for part, what in [(kind, value)] if kind is op.LITERAL else value:
        if part is op.NEGATE:
            negated = True
        elif part is op.LITERAL:
            found.add(what)
        elif part is op.RANGE:
            found.update(range(what[0], what[1] + 1))
        else:
            raise ValueError(f"a sign can't use {part}")
    if any_case:
        found |= {b ^ 32 for b in found if 65 <= b & ~32 <= 90}
    return _ALL_BYTES - found if negated else frozenset(found)


class SignAutomaton:
    """Deterministic, minimal automaton that tells which signs occur anywhere in a text, in one pass over its bytes."""

    def __init__(self, signs: list[bytes]):
        graph = _Graph()
        root = graph.node()
        marks: dict[int, int] = {}
        for number, sign in enumerate(signs):
            first = graph.node()
            graph.empty[root].append(first)
            marks[graph.add(regex_parser.parse(sign), first)] = 1 << number
        # Subset construction; the root stays in each subset, as a sign may begin at any byte.
        always = graph.closure([root])
        numbers, subsets, steps = {always: 0}, [always], []
        for subset in subsets:
            targets: dict[int, set[int]] = defaultdict(set)
            for node in subset:
                for allowed, target in graph.moves[node]:
                    for byte in allowed:
                        targets[byte].add(target)
            row = [0] * 256
            for byte, nodes in targets.items():
                after = graph.closure(nodes) | always
                if after not in numbers:
                    numbers[after] = len(subsets)
                    subsets.append(after)
                row[byte] = numbers[after]
            steps.append(row)
        told = [sum({marks.get(node, 0) for node in subset}) for subset in subsets]
        # Minimisation: states stay together while they tell the same and lead to the same groups.
        group, count = told, 0
        while len(set(group)) != count:
            count = len(set(group))
            ids: dict[tuple, int] = {}
            group = [ids.setdefault((group[s], *(group[t] for t in steps[s])), len(ids)) for s in range(len(steps))]
        member = {g: s for s, g in reversed(list(enumerate(group)))}
        order = sorted(member, key=lambda g: (told[member[g]] > 0, g != group[0]))  # telling states last, the start first
        place = {g: n for n, g in enumerate(order)}
        self.steps = [place[group[t]] * 256 for g in order for t in steps[member[g]]]
        self.told = [told[member[g]] for g in order]
        self.telling = 256 * sum(not t for t in self.told)

    def signs_in(self, raw: bytes) -> int:
        """A bit for each sign that occurs in ``raw``."""
        steps, told, telling, found, state = self.steps, self.told, self.telling, 0, 0
        for byte in raw:
            state = steps[state + byte]
            if state >= telling:
                found |= told[state >> 8]
        return found


_CONTINUATION = bytes(range(0x80, 0xC0))


def find_secrets(raw: bytes | None, automaton: SignAutomaton, rules) -> list[dict]:
    """Secrets in a text by start, then rule order; offsets count characters, end exclusive."""
    found = automaton.signs_in(raw) if raw else 0
    spans = []
    for number, (kind, pattern, least) in enumerate(rules):
        if found >> number & 1:
            spans += [(m.start(), number, m.end(), kind) for m in pattern.finditer(raw) if m.end(1) - m.start(1) >= least]
    at = {b: len(raw[:b].translate(None, _CONTINUATION)) for start, _, end, _ in spans for b in (start, end)}
    return [{"kind": kind, "first": at[start], "last": at[end]} for start, _, end, kind in sorted(spans)]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
_SPANS_SQL = "array<struct<kind:string,first:bigint,last:bigint>>"


def _finder(rules: tuple[Rule, ...]) -> Callable[[], Callable[[bytes | None], list[dict]]]:
    """What a task calls once to get the function that finds secrets in a text."""
    automaton = SignAutomaton([rule.sign for rule in rules])

    def make():
        compiled = [(rule.kind, re.compile(rule.pattern), rule.least) for rule in rules]
        return lambda raw: find_secrets(raw, automaton, compiled)

    return make


def scan_secrets(documents: DataFrame, *, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with a column ``secrets``: kind, first character and end of each secret in the whole text.

    Needs no shuffle.  Null and empty texts have an empty list; other columns pass through unread and
    repeated rows stay; a column already named ``secrets`` is replaced.
    """
    find = _finder(rules)
    return documents.withColumn("secrets", per_value(find, _SPANS, _SPANS_SQL)(utf8(text)))


def _redact(text: str, spans: list[dict]) -> str:
    out, at = [], 0
    for span in spans:
        if span["first"] >= at:
            out += [text[at:span["first"]], f"[{span['kind']}]"]
        at = max(at, span["last"])
    return "".join([*out, text[at:]])


def redact_secrets(documents: DataFrame, *, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with each secret replaced by its kind in brackets; overlapping ones by the first one's kind.

    Texts without a secret stay exactly as they are.  Odd rows as in ``scan_secrets``.
    """
    finder = _finder(rules)

    def make():
        find = finder()

        def redacted(raw: bytes | None) -> str | None:
            spans = find(raw)
            return _redact(raw.decode(), spans) if spans else None

        return redacted

    # found and replaced in one call: each further Python step of a task takes a process of its own
    return documents.withColumn(text, F.coalesce(per_value(make, pa.string(), "string")(utf8(text)), F.col(text))).drop("secrets")
