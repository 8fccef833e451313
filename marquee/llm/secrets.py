"""Secrets found by one automaton for all rules.

Each rule is a prefix followed by a run of value characters.  All rules are
compiled together: subset construction gives one deterministic automaton,
which is minimised and laid out as a transition array.  A task walks its texts
through that array once, many stretches of text side by side.  The walk tells
which rules match in which stretch; there the expressions themselves then give
the exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KEYWORDS = "(password|passwd|secret|token|api_?key)"


@dataclass(frozen=True)
class Rule:
    """``prefix`` followed by ``at_least`` or more characters of the class ``value``."""

    kind: str
    prefix: str
    value: str
    at_least: int
    ignore_case: bool = False

    @property
    def expression(self) -> re.Pattern[bytes]:
        return re.compile(f"{self.prefix}({self.value}+)".encode(), re.IGNORECASE if self.ignore_case else 0)


BASE_RULES = (
    Rule("assign", KEYWORDS + r"""["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6, ignore_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
)
# Published token formats of code hosting, chat, map and payment services.
MORE_RULES = (
    Rule("code_host", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("maps", "AIza", "[A-Za-z0-9_-]", 35),
    Rule("payment", "[rs]k_live_", "[A-Za-z0-9]", 24),
)
RULES = BASE_RULES + MORE_RULES

#: After a distinctive prefix the automaton asks for this many value characters; the exact check for all.
ENOUGH = 8
LANE = 1024


def _parse(pattern: str, ignore_case: bool) -> list:
    """A tree of ("set", bytes), ("all", parts), ("any", parts) and ("many", part, least, most)."""
    tokens = re.findall(r"\\x[0-9A-Fa-f]{2}|\[[^]]+\]|\{\d+\}|.", pattern)

    def chars(token: str) -> frozenset[int]:
        found = {b for b in range(256) if re.fullmatch(token.encode(), bytes([b]), re.IGNORECASE if ignore_case else 0)}
        return frozenset(found)

    def either() -> tuple:
        options = [sequence()]
        while tokens and tokens[0] == "|":
            tokens.pop(0)
            options.append(sequence())
        return ("any", options)

    def sequence() -> tuple:
        parts: list = []
        while tokens and tokens[0] not in "|)":
            token = tokens.pop(0)
            if token == "(":
                part = either()
                tokens.pop(0)
            else:
                part = ("set", chars(token))
            while tokens and (tokens[0] in "?*+" or tokens[0][0] == "{"):
                sign = tokens.pop(0)
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(sign) or (int(sign[1:-1]),) * 2
                part = ("many", part, least, most)
            parts.append(part)
        return ("all", parts)

    return either()


@dataclass(frozen=True)
class Automaton:
    classes: np.ndarray  # byte -> column of the table
    table: np.ndarray  # state + column -> next state; states count in whole rows
    accepts: np.ndarray  # state -> bits of the rules that match here
    resets: np.ndarray  # byte -> whether it leads back to the start from anywhere


def compile_rules(rules: Sequence[Rule]) -> Automaton:
    """The minimal automaton that searches for all ``rules`` at once; at most 64."""
    if len(rules) > 64:
        raise ValueError(f"{len(rules)} rules; one automaton holds at most 64")
    moves: list[list[tuple[frozenset[int], int]]] = []
    free: list[list[int]] = []

    def state() -> int:
        moves.append([])
        free.append([])
        return len(moves) - 1

    def build(node: tuple, start: int) -> int:
        """Adds ``node`` after ``start``; the state where it ends."""
        kind, body = node[:2]
        if kind == "set":
            end = state()
            moves[start].append((body, end))
            return end
        if kind == "all":
            for part in body:
                start = build(part, start)
            return start
        end = state()
        if kind == "any":
            for part in body:
                free[build(part, start)].append(end)
            return end
        least, most = node[2:]
        for _ in range(least):
            start = build(body, start)
        if most is None:
            again = state()
            free[start].append(again)
            free[build(body, again)].append(again)
            start = again
        else:
            for _ in range(most - least):
                free[start].append(end)
                start = build(body, start)
        free[start].append(end)
        return end

    first, ends = state(), {}
    for bit, rule in enumerate(rules):
        least = min(rule.at_least, ENOUGH) if rule.prefix else rule.at_least
        begin = state()
        free[first].append(begin)
        ends[build(_parse(f"{rule.prefix}{rule.value}{{{least}}}", rule.ignore_case), begin)] = 1 << bit

    def closure(states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            for s in free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)

    # Bytes that every set treats alike share a column.
    sets = list({chars for out in moves for chars, _ in out})
    columns: dict[tuple, int] = {}
    classes = np.array([columns.setdefault(tuple(b in s for s in sets), len(columns)) for b in range(256)], "u1")
    sample = [int(np.flatnonzero(classes == c)[0]) for c in range(len(columns))]

    # Subset construction; the start belongs to every subset, as a match may begin anywhere.
    begin = closure({first})
    subsets, rows, todo = {begin: 0}, [], [begin]
    for subset in todo:
        row = []
        for byte in sample:
            reached = {end for s in subset for chars, end in moves[s] if byte in chars}
            following = closure(reached) | begin if reached else begin
            if following not in subsets:
                subsets[following] = len(subsets)
                todo.append(following)
            row.append(subsets[following])
        rows.append(row)
    table = np.array(rows)
    bits = np.min_scalar_type((1 << len(rules)) - 1)
    accepts = np.array([sum(ends.get(s, 0) for s in subset) for subset in subsets], bits)

    # Minimisation: split the groups of states until all members of each move alike.
    group, n = np.unique(accepts, return_inverse=True)[1], 0
    while group.max() + 1 > n:
        n = group.max() + 1
        group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
    member = np.unique(group, return_index=True)[1]
    table, accepts, start = group[table[member]], accepts[member], group[0]
    # The start becomes state 0.
    order = np.argsort(np.arange(len(member)) != start, kind="stable")
    rank = np.argsort(order)
    table, accepts = rank[table[order]], accepts[order]
    width = table.shape[1]
    resets = (table == 0).all(axis=0)[classes]
    return Automaton(classes, (table * width).ravel().astype("i4"), np.repeat(accepts, width), resets)


def _stretches(found: Automaton, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and matching rules of the stretches of ``data`` in which a rule matches.

    ``starts`` are the starts of the texts.  Texts are cut where no match can
    cross, so that the stretches can be walked side by side.
    """
    cuts = np.flatnonzero(found.resets[data]) + 1
    wanted = np.searchsorted(cuts, np.arange(LANE, len(data), LANE))
    begin = np.unique(np.concatenate([starts, cuts[wanted[wanted < len(cuts)]]]))
    begin = begin[begin < len(data)]
    length = np.diff(np.append(begin, len(data)))
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    columns, state, seen = found.classes[data], np.zeros(len(begin), "i4"), np.zeros(len(begin), found.accepts.dtype)
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
    for step, n in enumerate(active.tolist()):
        state[:n] = found.table[state[:n] + columns[begin[:n] + step]]
        seen[:n] |= found.accepts[state[:n]]
    hit = np.flatnonzero(seen)
    hit = hit[np.argsort(begin[hit])]
    return begin[hit], begin[hit] + length[hit], seen[hit]


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[re.Pattern[bytes]]]:
    return compile_rules(rules), [rule.expression for rule in rules]


def find_spans(texts: Sequence[str | None], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """Per text the spans (start, rule number, end) in code points, in order."""
    automaton, expressions = _compiled(rules)
    raw = [(text or "").encode() for text in texts]
    ends = np.cumsum([len(x) for x in raw])
    data = np.frombuffer(b"".join(raw), "u1")
    spans: list[list[tuple[int, int, int]]] = [[] for _ in raw]
    starts = ends - [len(x) for x in raw] if raw else ends
    for begin, end, bits in zip(*(x.tolist() for x in _stretches(automaton, data, starts))):
        doc = int(np.searchsorted(ends, begin, "right"))
        base = int(starts[doc])
        for number, expression in enumerate(expressions):
            if bits >> number & 1:
                for match in expression.finditer(raw[doc], begin - base, end - base):
                    if len(match[match.re.groups]) >= rules[number].at_least:
                        spans[doc].append((match.start(), number, match.end()))
    for doc, found in enumerate(spans):
        if found:
            if not raw[doc].isascii():
                inner = np.cumsum((np.frombuffer(raw[doc], "u1") & 0xC0) == 0x80)
                found[:] = [(s - int(inner[s]), k, e - int(inner[e - 1])) for s, k, e in found]
            found.sort()
    return spans


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and its ``spans`` (kind, start, end), for every document.

    Offsets count code points, the end is exclusive.  Spans are ordered by
    start, then by the order of the rules.  A null text has none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = find_spans(part["text"].to_pylist(), rules)
                spans = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in own] for own in found]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(spans, kind)], ["doc_id", "spans"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    slim = docs.select(docs[id].cast("bigint").alias("id"), docs[text].alias("text"))
    return slim.mapInArrow(scan, "doc_id bigint, spans array<struct<kind:string,start:int,end:int>>")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``[kind]``.

    Overlapping spans become one replacement, named for the first.
    """

    def clean(body: str | None, spans: list[tuple[int, int, int]]) -> str | None:
        out, done = [], 0
        for start, number, end in spans:
            if start >= done:
                out.append(body[done:start] + f"[{rules[number].kind}]")
            done = max(done, end)
        return "".join(out) + body[done:] if spans else body

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                column = part.schema.get_field_index(text)
                bodies = part[column].to_pylist()
                cleaned = [clean(b, s) for b, s in zip(bodies, find_spans(bodies, rules))]
                yield part.set_column(column, part.schema.field(column), pa.array(cleaned, part.schema.field(column).type))

    return docs.mapInArrow(redact, docs.schema)
