"""Secret scan with one automaton for all rules.

Each rule is a regular expression over ASCII. Subset construction turns all of
them into a single deterministic automaton whose state says, for every rule,
how far its leftmost match has come; minimisation merges states that behave
alike. A text's UTF-8 bytes then pass through the transition array once, and
the states report where a match of a rule has just ended. Its start is found by
running that rule's reversed automaton back from the end.

Matches are the leftmost-longest ones that do not overlap, rule by rule. A rule
must be such that a match, as it grows, stays a match until it ends (as in
``AKIA[A-Z0-9]+``); other rules are refused when they are compiled.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass
from functools import cache
from re import _constants as ops
from re import _parser as parser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches; those that ``keep`` does not match as a whole are dropped.

    ``rest`` is what a match goes on with where it ends, such as the key below its header line.
    """

    kind: str
    pattern: str
    keep: str = ""
    ignore_case: bool = False
    rest: str = ""


ASSIGNED = (r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
            r"[A-Za-z0-9+/_.=-]")

# A key in lines of base64, to its footer if it has one. A dash ends it otherwise, so no text is searched twice.
KEY_BODY = (r"(?:[A-Za-z0-9+/=\s:,.\\]|-(?!-))*-----END [A-Z ]*PRIVATE KEY-----"
            r"|(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]{16,})*")

RULES = (
    Rule("assign", ASSIGNED + "+", ASSIGNED + "{6,}", ignore_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=KEY_BODY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


class _Graph:
    """Nondeterministic automaton of one rule: edges on byte sets, and free moves."""

    def __init__(self, rule: Rule):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        self.fold = rule.ignore_case
        self.start = self._node()
        self.end = self._sequence(parser.parse(rule.pattern), self.start)

    def _node(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def _on(self, chars, at: int) -> int:
        chars = {ord(v) for c in chars for v in ({chr(c).lower(), chr(c).upper()}
                                                 if self.fold else {chr(c)})}
        to = self._node()
        self.edges[at].append((frozenset(chars), to))
        return to

    def _sequence(self, items, at: int) -> int:
        for op, arg in items:
            if op is ops.LITERAL:
                at = self._on([arg], at)
            elif op is ops.IN:
                chars: set[int] = set()
                for kind, value in arg:
                    if kind is ops.LITERAL:
                        chars.add(value)
                    elif kind is ops.RANGE:
                        chars.update(range(value[0], value[1] + 1))
                    else:
                        raise ValueError(f"unsupported in a set: {kind}")
                at = self._on(chars, at)
            elif op is ops.SUBPATTERN:
                at = self._sequence(arg[3], at)
            elif op is ops.BRANCH:
                ends = [self._sequence(branch, at) for branch in arg[1]]
                at = self._node()
                for end in ends:
                    self.free[end].append(at)
            elif op is ops.MAX_REPEAT:
                least, most, body = arg
                for _ in range(least):
                    at = self._sequence(body, at)
                if most is ops.MAXREPEAT:
                    loop = self._node()
                    self.free[at].append(loop)
                    self.free[self._sequence(body, loop)].append(loop)
                    at = loop
                else:
                    skips = [at]
                    for _ in range(most - least):
                        at = self._sequence(body, at)
                        skips.append(at)
                    at = self._node()
                    for skip in skips:
                        self.free[skip].append(at)
            else:
                raise ValueError(f"unsupported in a rule: {op}")
        return at

    def reversed(self) -> "_Graph":
        back = object.__new__(_Graph)
        back.edges, back.free = [[] for _ in self.edges], [[] for _ in self.edges]
        back.start, back.end = self.end, self.start
        for node, edges in enumerate(self.edges):
            for chars, to in edges:
                back.edges[to].append((chars, node))
            for to in self.free[node]:
                back.free[to].append(node)
        return back

    def closure(self, nodes) -> frozenset[int]:
        found, todo = set(nodes), list(nodes)
        while todo:
            for to in self.free[todo.pop()]:
                if to not in found:
                    found.add(to)
                    todo.append(to)
        return frozenset(found)

    def move(self, nodes: frozenset[int], byte: int) -> frozenset[int]:
        return self.closure({to for n in nodes for chars, to in self.edges[n] if byte in chars})


class _Search:
    """Leftmost-longest search for one rule, as a deterministic step function.

    A state is whether a match is under way and the node sets of all possible
    starts, the earliest first. A match cuts off later starts.
    """

    def __init__(self, rule: Rule):
        self.rule, self.graph = rule, _Graph(rule)
        self.first = self.graph.closure({self.graph.start})
        if self.graph.end in self.first:
            raise ValueError(f"rule {rule.kind} matches the empty text")
        self.idle = (False, ())
        self.step = cache(self._step)

    def _step(self, state, byte: int):
        """The next state, and whether a match ended just before ``byte``."""
        matched, starts = state
        alive, seen = [], set()
        for nodes in starts if matched else (*starts, self.first):
            nodes = self.graph.move(nodes, byte) - seen
            if nodes:
                alive.append(nodes)
                seen |= nodes
                if self.graph.end in nodes:
                    if len(alive) > 1:
                        raise ValueError(f"rule {self.rule.kind}: matches may start inside others")
                    return (True, tuple(alive)), False
        if not matched:
            return (False, tuple(alive)), False
        if alive:
            raise ValueError(f"rule {self.rule.kind}: a match may stop being one as it grows")
        return self._step(self.idle, byte)[0], True


@dataclass(frozen=True)
class Automaton:
    """Transition array over byte classes; for each state, which rules' matches ended or are open."""

    classes: bytes
    moves: array
    ended: tuple[int, ...]
    open: tuple[int, ...]


def compile_rules(rules: tuple[Rule, ...]) -> Automaton:
    """The minimal automaton that searches for all ``rules`` at once."""
    searches = [_Search(rule) for rule in rules]
    sets = sorted({chars for s in searches for edges in s.graph.edges for chars, _ in edges}, key=sorted)
    kinds: dict[tuple, int] = {}
    classes = bytes(kinds.setdefault(tuple(b in chars for chars in sets), len(kinds))
                    for b in range(256))
    sample = [classes.index(k) for k in range(len(kinds))]

    states = {(tuple(s.idle for s in searches), 0): 0}
    order, moves = list(states), []
    for where, _ in order:
        row = []
        for byte in sample:
            steps = [s.step(state, byte) for s, state in zip(searches, where, strict=True)]
            to = (tuple(state for state, _ in steps), sum(end << i for i, (_, end) in enumerate(steps)))
            if to not in states:
                states[to] = len(order)
                order.append(to)
            row.append(states[to])
        moves.append(row)
    ended = [mask for _, mask in order]
    pending = [sum(state[0] << i for i, state in enumerate(where)) for where, _ in order]

    # Minimisation: split groups of states until all in a group move to the same groups.
    names: dict[tuple, int] = {}
    group = [names.setdefault(x, len(names)) for x in zip(ended, pending, strict=True)]
    while True:
        count, names = len(names), {}
        group = [names.setdefault((group[i], *(group[to] for to in row)), len(names))
                 for i, row in enumerate(moves)]
        if len(names) == count:
            break
    member = [group.index(g) for g in range(len(names))]
    return Automaton(classes, array("H", [group[to] for i in member for to in moves[i]]),
                     tuple(ended[i] for i in member), tuple(pending[i] for i in member))


class Scanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...], automaton: Automaton):
        self.rules = rules
        self.back = [_Graph(rule).reversed() for rule in rules]
        self.back_step = [cache(graph.move) for graph in self.back]
        self.keep = [re.compile((r.keep or r.pattern).encode(), re.IGNORECASE if r.ignore_case else 0)
                     for r in rules]
        self.rest = [re.compile(r.rest.encode()) for r in rules]
        width = max(automaton.classes) + 1
        # One row for each state: the next row for each byte, then the rules whose match ended.
        rows = [[None] * 257 for _ in automaton.ended]
        for i, row in enumerate(rows):
            to = [rows[s] for s in automaton.moves[i * width:(i + 1) * width]]
            row[:256] = [to[c] for c in automaton.classes]
            row[256] = automaton.ended[i]
            row.append(automaton.open[i])
        self.first = rows[0]

    def _start(self, rule: int, data: bytes, end: int, least: int) -> int:
        graph, step = self.back[rule], self.back_step[rule]
        nodes, start, at = graph.closure({graph.start}), end, end
        while at > least and nodes:
            at -= 1
            nodes = step(nodes, data[at])
            if graph.end in nodes:
                start = at
        return start

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` in code points, by start, then in the order of the rules."""
        data = (text or "").encode("utf-8", "surrogatepass")
        row, ends = self.first, []
        for at, byte in enumerate(data):
            row = row[byte]
            if row[256]:
                ends.append((at, row[256]))
        if row[257]:
            ends.append((len(data), row[257]))
        found, last = [], [0] * len(self.rules)
        for end, mask in ends:
            for i, rule in enumerate(self.rules):
                if mask >> i & 1:
                    start = self._start(i, data, end, last[i])
                    last[i] = end
                    if self.keep[i].fullmatch(data, start, end):
                        last[i] = self.rest[i].match(data, end).end()
                        found.append((start, i, last[i]))
        found.sort()
        points, at, spans = 0, 0, []
        for start, i, end in found:
            points += len(data[at:start].decode("utf-8", "surrogatepass"))
            at = start
            spans.append((self.rules[i].kind, points, points + end - start))  # a match is ASCII
        return spans


@cache
def _scanner(rules: tuple[Rule, ...], classes: bytes, moves: bytes, ended, pending) -> Scanner:
    return Scanner(rules, Automaton(classes, array("H", moves), ended, pending))


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets of a text: ``array<struct<kind, start, end>>`` in code points.

    Whole texts are scanned, of any length. A null or empty text has none.
    """
    a = compile_rules(rules)
    shipped = (rules, a.classes, a.moves.tobytes(), a.ended, a.open)

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        scanner = _scanner(*shipped)
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in scanner.spans(t)]
                          for t in texts], dtype=object)

    return scan(text)


def without_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, the first names them."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += text[at:start], "[", kind, "]"
        at = max(at, end)
    return "".join([*out, text[at:]])


def redacted(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``text`` with each secret replaced by its kind in brackets, in time that grows with its length alone.

    Scanning and replacing are one step, so a text goes to Python once. A null stays null.
    """
    a = compile_rules(rules)
    shipped = (rules, a.classes, a.moves.tobytes(), a.ended, a.open)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        scanner = _scanner(*shipped)
        return pd.Series([None if t is None else without_spans(t, scanner.spans(t)) for t in texts], dtype=object)

    return clean(text)
