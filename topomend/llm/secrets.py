"""Finding secrets in texts with one automaton for all rules.

The rules' patterns are compiled together: parsed patterns become one nondeterministic automaton, the
subset construction makes it deterministic, and merging equivalent states minimises it. What remains is
one array of transitions by state and byte class, small and broadcast with the job. Each task runs it
over the bytes of a whole batch, many stretches side by side, and learns which rules match in which
text, in one pass whatever the number of rules. Only those texts and rules then get the exact spans.

Null and empty texts have no secrets; an empty table gives an empty table. Spans count code points.
"""

from __future__ import annotations

import re
import re._constants as op
import re._parser as parser
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topomend.llm.batches import text_bytes, text_slices


@dataclass(frozen=True)
class Rule:
    """``pattern``: ASCII text of the pattern; a match counts if ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    flags: int = re.ASCII


#: Assigned passwords and tokens, access key ids and long hexadecimal strings.
COMMON_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12, flags=re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]+", least=16),
)
#: Tokens with a maker's prefix, signed web tokens and private key blocks.
PREFIXED_RULES = (
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = COMMON_RULES + PREFIXED_RULES

#: A repetition of more than this many items is scanned as this many; the exact step knows the rest.
COUNTED = 8
#: No UTF-8 text has this byte; it stands between texts and sets the automaton back.
BETWEEN = 255
LANE = 2048


class _Nfa:
    """States with moves on sets of bytes; grows as parsed patterns are added."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def on(self, at: int, codes: set[int]) -> int:
        to = self.state()
        self.moves[at].append((frozenset(codes), to))
        return to

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for to in self.free[todo.pop()]:
                if to not in seen:
                    seen.add(to)
                    todo.append(to)
        return frozenset(seen)

    def add(self, items, at: int, fold: bool) -> int:
        for kind, value in items:
            if kind is op.LITERAL:
                at = self.on(at, _either_case({value}, fold))
            elif kind is op.IN:
                at = self.on(at, _either_case(_members(value), fold))
            elif kind is op.SUBPATTERN:
                at = self.add(value[3], at, fold)
            elif kind is op.BRANCH:
                ends, to = [self.add(branch, at, fold) for branch in value[1]], self.state()
                for end in ends:
                    self.free[end].append(to)
                at = to
            elif kind is op.MAX_REPEAT:
                low, high, body = value
                for _ in range(min(low, COUNTED)):
                    at = self.add(body, at, fold)
                if high is op.MAXREPEAT or high > COUNTED:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(body, loop, fold)].append(loop)
                    at = loop
                else:
                    end = self.state()
                    for _ in range(high - min(low, COUNTED)):
                        self.free[at].append(end)
                        at = self.add(body, at, fold)
                    self.free[at].append(end)
                    at = end
            else:
                raise ValueError(f"patterns of rules can't use {kind}")
        return at


def _members(items) -> set[int]:
    out: set[int] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            out.add(value)
        elif kind is op.RANGE:
            out.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"classes of rules can't use {kind}")
    return out


def _either_case(codes: set[int], fold: bool) -> set[int]:
    if max(codes) > 127:
        raise ValueError("patterns of rules are ASCII")
    return codes | {ord(x) for c in codes for x in (chr(c).lower(), chr(c).upper())} if fold else codes


def _scan_pattern(rule: Rule) -> list:
    """What the automaton looks for: a lone repetition at its least length, else the pattern as it is.

    Counting characters after a keyword would need a state for every set of counts that run at once, so
    a keyword with one character after it is enough here; the exact step knows the length.
    """
    items = list(parser.parse(rule.pattern, rule.flags))
    if len(items) == 1 and items[0][0] is op.MAX_REPEAT and not rule.group:
        low, high, body = items[0][1]
        return [(op.MAX_REPEAT, (max(low, rule.least), high, body))]
    return items


@dataclass
class Automaton:
    """``table[state * n_classes + classes[byte]]`` is the next state; ``rules[state]`` has a bit per rule."""

    table: np.ndarray
    classes: np.ndarray
    rules: np.ndarray
    n_classes: int

    def matching(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the bits of the rules that match somewhere in it."""
        n = len(offsets) - 1
        found = np.zeros(n, dtype=self.rules.dtype)
        if not len(raw):
            return found
        spaced = np.insert(raw, offsets[1:-1], BETWEEN)
        begins = offsets[:-1] + np.arange(n)
        lanes = -(-len(spaced) // LANE)
        padded = np.full(lanes * LANE, BETWEEN, dtype=np.uint8)
        padded[:len(spaced)] = spaced
        steps = np.ascontiguousarray(self.classes[padded].reshape(lanes, LANE).T)
        states = np.empty((LANE, lanes), dtype=self.table.dtype)
        now = np.zeros(lanes, dtype=self.table.dtype)
        for t in range(LANE):
            states[t] = now = self.table[now.astype(np.intp) * self.n_classes + steps[t]]
        # Every stretch was begun in the first state. Repeat those that the one before leaves in another.
        entered = np.zeros(lanes, dtype=self.table.dtype)
        while True:
            left = np.concatenate([[0], states[-1, :-1]]).astype(self.table.dtype)
            todo = np.flatnonzero(left != entered)
            if not len(todo):
                break
            entered[todo] = now = left[todo]
            for t in range(LANE):
                now = self.table[now.astype(np.intp) * self.n_classes + steps[t, todo]]
                differs = now != states[t, todo]
                todo, now = todo[differs], now[differs]
                if not len(todo):
                    break
                states[t, todo] = now
        step, lane = np.nonzero(self.rules[states]) if self.rules.any() else ([], [])
        np.bitwise_or.at(found, np.searchsorted(begins, np.asarray(lane) * LANE + step, side="right") - 1,
                         self.rules[states[step, lane]])
        return found


def compile_rules(rules: tuple[Rule, ...]) -> Automaton:
    """One minimal automaton that finds all rules, wherever in a text they begin."""
    nfa = _Nfa()
    start, accepts = nfa.state(), {}
    for i, rule in enumerate(rules):
        first = nfa.state()
        nfa.free[start].append(first)
        accepts[nfa.add(_scan_pattern(rule), first, bool(rule.flags & re.IGNORECASE))] = 1 << i

    # Bytes that no pattern tells apart share a class.
    sets = {codes for moves in nfa.moves for codes, _ in moves}
    marks = np.array([[b in codes for codes in sets] for b in range(256)], dtype=bool)
    _, samples, classes = np.unique(marks, axis=0, return_index=True, return_inverse=True)
    classes, between = classes.reshape(-1).copy(), len(samples)
    classes[BETWEEN] = between

    first = nfa.closure({start})
    numbers, todo, rows = {first: 0}, [first], []
    while todo:
        states, todo = todo, []
        for subset in states:
            row = []
            moves = [move for s in subset for move in nfa.moves[s]]
            for byte in samples.tolist():
                to = nfa.closure({start, *(to for codes, to in moves if byte in codes)})
                if to not in numbers:
                    numbers[to] = len(numbers)
                    todo.append(to)
                row.append(numbers[to])
            rows.append([*row, 0])
    table = np.array(rows)
    bits = np.array([sum({accepts.get(s, 0) for s in subset}) for subset in numbers], dtype=np.int64)

    # States are equal if they accept the same rules and lead to equal states.
    group, count = np.unique(bits, return_inverse=True)[1].reshape(-1), 0
    while group.max() + 1 > count:
        count = group.max() + 1
        group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].reshape(-1)
    order = np.unique(group, return_index=True)[1]
    order = np.concatenate([[0], order[order != order[group[0]]]])  # the first state stays number 0
    number = np.empty(count, dtype=np.int64)
    number[group[order]] = np.arange(count)
    small = np.uint16 if count < 1 << 16 else np.int32
    return Automaton(number[group[table[order]]].astype(small).reshape(-1), classes.astype(np.uint8), bits[order],
                     between + 1)


def exact_spans(text: str, rule: Rule) -> list[tuple[str, int, int]]:
    """Leftmost matches that don't overlap, without those that are too short."""
    return [(rule.kind, *m.span()) for m in re.finditer(rule.pattern, text, rule.flags)
            if len(m[rule.group]) >= rule.least]


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def spans_column(spans: list[list[tuple[str, int, int]]]) -> pa.Array:
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in x] for x in spans], type=_ARROW_SPANS)


def map_spans(docs: DataFrame, find: Callable[[pa.RecordBatch], list[list[tuple[str, int, int]]]], key: str,
              text: str) -> DataFrame:
    """(key, spans) of every row, by a function from a batch to each text's spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, text):
                yield pa.RecordBatch.from_arrays([batch[key], spans_column(find(batch))], names=[key, "spans"])

    return docs.select(key, text).mapInArrow(run, T.StructType([docs.schema[key], T.StructField("spans", SPANS)]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(key, spans) per row of ``docs``: kind, start and end (exclusive) of every secret in its text."""
    automaton = docs.sparkSession.sparkContext.broadcast(compile_rules(rules))

    def find(batch: pa.RecordBatch) -> list[list[tuple[str, int, int]]]:
        found = automaton.value.matching(*text_bytes(batch[text])).tolist()
        return [[s for i, rule in enumerate(rules) if bits >> i & 1 for s in exact_spans(batch[text][row].as_py(), rule)]
                if bits else [] for row, bits in enumerate(found)]

    return map_spans(docs, find, key, text)


def joined(spans, kinds: list[str], by_start: bool):
    """Spans as ``kind:start:end`` joined by commas, by start or first by kind in the order of ``kinds``."""
    rank = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(
        *([s["start"], F.array_position(rank, s["kind"])] if by_start else
          [F.array_position(rank, s["kind"]), s["start"]]), s["end"],
        F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("said")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["said"]), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each common kind, a digest of their spans, and all spans."""
    common = [r.kind for r in COMMON_RULES]
    kinds = [r.kind for r in RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(common))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select(
        "doc_id", *map(count, common), F.sha2(joined(base, kinds, True), 256).alias("base_sha256"),
        joined(F.col("spans"), kinds, True).alias("spans"))
