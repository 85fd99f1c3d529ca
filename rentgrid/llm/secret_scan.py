"""Secrets in whole texts: known forms, and strings of like format by inferred grammars.

Three fixed patterns find credentials that are named as such or have a known form. The
formats of those found are then learned: their strings build a prefix tree whose
states are merged where their continuations are statistically compatible, which leaves a
small probabilistic automaton. Another automaton is learned from long strings that no
pattern found. Every other long string of a text is scored by both, and is a secret too
if the credentials' automaton makes it far likelier.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.llm.tables import read

# Kind, pattern, the group that must be long enough, and its least length.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
KINDS = ("assign", "access", "hex", "format")
PATTERNS = (("assign", ASSIGNED, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]{24,}"), 0, 24))
# Strings that may be secrets by their format.
CANDIDATE = re.compile("[A-Za-z0-9+/_=-]{12,}")
# Learned from at most so many different strings of each kind. Longer strings are learned in parts.
STRINGS = 400
PART = 200
# Significance of the test that keeps two states apart.
ALPHA = 0.05
# A string is a secret if it is at least e^MARGIN times likelier as a credential.
MARGIN = 6.0
END = "$"
# Documents that leave a task together.
HANDED_ON = 256

Span = tuple[int, int, str]


def named_secrets(text: str) -> list[Span]:
    """(start, end, kind) of all matches of the fixed patterns, leftmost first in each kind."""
    return [(m.start(), m.end(), kind) for kind, pattern, group, least in PATTERNS
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def candidates(text: str, known: list[Span]) -> Iterator[re.Match]:
    """Long strings of the text that overlap no known secret."""
    ahead, reach = iter(sorted(known)), 0
    start, end, _ = next(ahead, (len(text), 0, ""))
    for match in CANDIDATE.finditer(text):
        while start < match.end():
            reach = max(reach, end)
            start, end, _ = next(ahead, (len(text), 0, ""))
        if reach <= match.start():
            yield match


_SYMBOLS = {ord(c): "0" if c.isdigit() else "f" if c in "abcdef" else "z" if c.islower() else "Z" if c.isupper() else "-"
            for c in map(chr, range(33, 127))}


def symbols(string: str) -> str:
    """The string's format: digits, letters a to f, other letters and signs, by case."""
    return string.translate(_SYMBOLS)


class Automaton:
    """A probabilistic automaton inferred from strings by merging compatible states."""

    def __init__(self, strings: list[str]) -> None:
        # A state has a count for each symbol that leaves it, END included, and its successors.
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        for string in strings:
            state = 0
            for symbol in symbols(string):
                self.counts[state][symbol] = self.counts[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.counts.append({})
                    self.next.append({})
                state = self.next[state][symbol]
            self.counts[state][END] = self.counts[state].get(END, 0) + 1
        self._merge_states()
        # For each state, what each symbol that it knows costs and leads to, and what any other one costs.
        self.steps = [({s: (math.log((n + 0.05) / (sum(c.values()) + 0.3)), self.next[k].get(s, 0)) for s, n in c.items()},
                       math.log(0.05 / (sum(c.values()) + 0.3))) for k, c in enumerate(self.counts)]

    def _merge_states(self) -> None:
        kept = [0]
        while edge := next(((k, symbol) for k in kept for symbol in sorted(self.next[k]) if self.next[k][symbol] not in kept), None):
            state = self.next[edge[0]][edge[1]]
            same = next((k for k in kept if self._compatible(k, state)), None)
            if same is None:
                kept.append(state)
            else:
                self.next[edge[0]][edge[1]] = same
                self._fold(same, state)

    def _compatible(self, one: int, other: int) -> bool:
        """Whether no continuation's share differs by more than Hoeffding's bound allows."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.counts[a].values()), sum(self.counts[b].values())
            bound = math.sqrt(math.log(2 / ALPHA) / 2) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.counts[a].get(s, 0) / n - self.counts[b].get(s, 0) / m) > bound for s in {*self.counts[a], *self.counts[b]}):
                return False
            # States seen a few times are within the bound of any other.
            if m > 2:
                pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[b] if s in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Adds the tree below ``state`` to ``into``."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            for symbol, n in self.counts[b].items():
                self.counts[a][symbol] = self.counts[a].get(symbol, 0) + n
            for symbol, following in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], following))
                else:
                    self.next[a][symbol] = following

    def likelihood(self, string: str) -> float:
        """Natural logarithm of the string's smoothed probability; a path that the automaton
        doesn't have continues in its first state at the cost of an unseen symbol."""
        state, total = 0, 0.0
        for symbol in symbols(string) + END:
            known, unknown = self.steps[state]
            cost, state = known.get(symbol, (unknown, 0))
            total += cost
        return total


Model = tuple[list[Automaton], Automaton] | None


def learned_formats(docs: DataFrame, text: str = "text") -> Model:
    """(an automaton for each kind of credential, one for ordinary strings), or nothing if the
    texts lack either. All texts are searched; of their different strings those with the
    smallest digests are learned from, at most ``STRINGS`` of each kind."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for value in batch.column(0):
                content = value.as_py()
                known = named_secrets(content)
                for start, end, kind in known:
                    string = ASSIGNED.match(content, start)[2] if kind == "assign" else content[start:end]
                    found.update((kind, string[k:k + PART]) for k in range(0, len(string), PART))
                found.update(("", m[0][k:k + PART]) for m in candidates(content, known) for k in range(0, len(m[0]), PART))
            rows = [(kind, string, hashlib.md5(string.encode()).hexdigest()) for kind, string in found]
            yield pa.record_batch([pa.array(x, pa.string()) for x in (zip(*rows, strict=True) if rows else ((), (), ()))], ["kind", "string", "digest"])

    found = docs.select(F.coalesce(text, F.lit("")).alias("text")).mapInArrow(collect, "kind string, string string, digest string")
    found = found.distinct().withColumn("part", F.substring("digest", -1, 1))
    # The smallest digests of each part first, so that no task sorts all strings of a kind.
    for keys in (["kind", "part"], ["kind"]):
        found = found.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("digest"))).where(F.col("place") <= STRINGS)
    strings: dict[str, list[str]] = {}
    for row in found.orderBy("kind", "place").collect():
        strings.setdefault(row.kind, []).append(row.string)
    ordinary = strings.pop("", None)
    return ([Automaton(strings[kind]) for kind in sorted(strings)], Automaton(ordinary)) if strings and ordinary else None


def all_secrets(text: str, model: Model) -> list[Span]:
    """Named secrets and strings of a learned format, by start, then kind."""
    spans = named_secrets(text)
    if model:
        formats, ordinary = model
        spans += [(m.start(), m.end(), "format") for m in candidates(text, spans)
                  if max(f.likelihood(m[0]) for f in formats) - ordinary.likelihood(m[0]) > MARGIN]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scanned(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every row of ``docs``.

    ``spans`` lists all secrets as kind:start:end, in code points with the end exclusive;
    ``base_sha256`` is the digest of that list without those of kind 'format'. A null text
    counts as an empty one.
    """
    model = learned_formats(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[] for _ in range(5)]
            for value in batch.column(1):
                spans = all_secrets(value.as_py(), model)
                for k in range(3):
                    out[k].append(sum(kind == KINDS[k] for _, _, kind in spans))
                named = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans if kind != "format")
                out[3].append(hashlib.sha256(named.encode()).hexdigest())
                out[4].append(",".join(f"{kind}:{start}:{end}" for start, end, kind in spans))
            yield pa.record_batch([batch.column(0), *(pa.array(x, pa.int64() if k < 3 else pa.string()) for k, x in enumerate(out))],
                                  ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def without_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and ``n_chars`` to match."""
    model = learned_formats(docs)

    def masked(text: str) -> str:
        parts, end = [], 0
        for start, stop, _ in all_secrets(text, model):
            if start >= end:
                parts += [text[end:start], mark]
            end = max(end, stop)
        return "".join(parts) + text[end:]

    text_at = docs.columns.index("text")

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, HANDED_ON):
                columns = batch.slice(start, HANDED_ON).columns
                columns[text_at] = pa.array([t and masked(t) for t in columns[text_at].to_pylist()], columns[text_at].type)
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    # Whole rows go through, so that none wait in memory for their masked texts.
    hidden = docs.mapInArrow(hide, docs.schema)
    return hidden.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text"))).select(docs.columns)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of all documents."""
    return scanned(read(spark, base, "documents"))
