"""Find personal data: fixed formats, and their damaged repeats by a skip-chain conditional random field."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.llm.batches import slices
from shufflelens.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Share of entities assumed to be written so that the fixed formats miss them, and the least probability of a found one.
MISSED = 0.1
CERTAIN = 0.9

# Candidates at most this many characters apart are neighbours in the chain.
CHAIN_CHARS = 200

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# The part before an @ is tried only where such a part can begin, so a long run without one is read once.
_CANDIDATE = re.compile(r"(?:(?<![^\s@<>()\",;])[^\s@<>()\",;]+)?@[^\s@<>()\",;]+|\+?[0-9](?:[\x20().-]{0,3}[0-9])+")
_NO_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """An address begins where the characters allowed before its @ begin, but not inside the address before it."""
    end = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield Span(0, start, end)
        at = text.find("@", max(at + 1, end))


def known_spans(text: str) -> list[Span]:
    """Matches of the fixed formats by kind, then start; a match that fails its check uses up its characters."""
    spans = list(_emails(text))
    spans += [Span(1, *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    spans += [Span(2, *m.span()) for m in _CARD.finditer(text)
              if 13 <= len(d := _NO_DIGIT.sub("", m[0])) <= 19 and _luhn(d)]
    return spans + [Span(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]


class Node(NamedTuple):
    """A candidate string: its place, its shape, what it shares with similar ones, and its kind (-1: none known)."""

    start: int
    end: int
    shape: str
    key: str
    kind: int


def _nodes(text: str, spans: list[Span]) -> list[Node]:
    ordered = sorted(spans, key=lambda s: s.start)
    nodes, at = [], 0
    for m in _CANDIDATE.finditer(text):
        found = m[0]
        digits = _NO_DIGIT.sub("", found)
        if "@" in found:
            shape, key = "@", found.partition("@")[0].lower()
        elif len(digits) >= 7:
            shape, key = f"{'+' * (found[0] == '+')}{min(len(digits), 20)}{'.' * min(found.count('.'), 4)}", digits[-7:]
        else:
            continue
        while at < len(ordered) and ordered[at].end <= m.start():
            at += 1
        kind = ordered[at].kind if at < len(ordered) and ordered[at].start < m.end() else -1
        nodes.append(Node(*m.span(), shape, key, kind))
    return nodes


def _links(nodes: list[Node]) -> list[tuple[int, int, int]]:
    """Pairs of nodes: neighbours in the chain (0), and similar ones however far apart (1).

    A node is linked to the last similar one of a known kind, else to the next;
    only where none is known, to the last similar one. So each of many damaged
    repeats hears from the intact string itself.
    """
    links: list[tuple[int, int, int]] = []
    known: dict[str, int] = {}
    for i, node in enumerate(nodes):
        if node.kind >= 0:
            known.setdefault(node.key, i)
    last: dict[str, int] = dict(known)
    for i, node in enumerate(nodes):
        if i and node.start - nodes[i - 1].end <= CHAIN_CHARS:
            links.append((i - 1, i, 0))
        if node.key and last.get(node.key, i) != i:
            links.append((last[node.key], i, 1))
        if node.kind >= 0 or node.key not in known:
            last[node.key] = i
    return links


class Field(NamedTuple):
    """Potentials: of each label (kinds, then none) by shape, and of the labels at both ends of a link by its type."""

    shapes: dict[str, np.ndarray]
    links: np.ndarray


def _normal(values: np.ndarray) -> np.ndarray:
    return values / values.sum(-1, keepdims=True)


def make_field(counts: dict[tuple[str, int, int], int]) -> Field:
    """Potentials from counts of ``(shape, kind, -1)`` and of ``(link type, label, label)``.

    In the chain a candidate without a kind counts as none; links between
    similar strings are counted only where both kinds are known.
    """
    n = len(KINDS)
    shapes: dict[str, np.ndarray] = defaultdict(lambda: np.full(n, 0.01))
    links = np.stack([np.ones((n + 1, n + 1)), np.eye(n + 1) * 50 + 0.1])
    for (what, a, b), count in counts.items():
        if b == -1:
            shapes[what][a] += count
        else:
            links[int(what), a, b] += count
            links[int(what), b, a] += count
    return Field({s: np.r_[MISSED * _normal(v), 1 - MISSED] for s, v in shapes.items()}, _normal(links))


def infer(nodes: list[Node], field: Field, rounds: int = 30) -> np.ndarray:
    """Label probabilities of each node by loopy message passing; known entities keep their kind."""
    labels = len(KINDS) + 1
    nothing = np.r_[np.full(labels - 1, 1e-6), 1.0]
    own = np.array([np.eye(labels)[x.kind] if x.kind >= 0 else field.shapes.get(x.shape, nothing) for x in nodes])
    links = np.array(_links(nodes), np.int64).reshape(-1, 3)
    source, target = np.r_[links[:, 0], links[:, 1]], np.r_[links[:, 1], links[:, 0]]
    between = field.links[np.r_[links[:, 2], links[:, 2]]]
    back = np.r_[np.arange(len(links)) + len(links), np.arange(len(links))]
    messages = np.full((len(source), labels), 1 / labels)
    # What is known stays known, however many undecided neighbours speak against it.
    local = np.where(own > 0, np.log(np.maximum(own, 1e-300)), -1e9)
    for _ in range(rounds):
        logs = local.copy()
        np.add.at(logs, target, np.log(messages))
        out = logs[source] - np.log(messages[back])
        out = np.exp(out - out.max(1, keepdims=True))
        new = _normal(np.einsum("ea,eab->eb", out, between) + 1e-12)
        change = np.abs(new - messages).max(initial=0)
        messages = (messages + new) / 2
        if change < 1e-4:
            break
    logs = local.copy()
    np.add.at(logs, target, np.log(messages))
    return _normal(np.exp(logs - logs.max(1, keepdims=True)))


def added_spans(text: str, spans: list[Span], field: Field) -> list[Span]:
    """Spans that only the field finds, none of which touches a known one."""
    if not spans:
        return []
    nodes = _nodes(text, spans)
    if all(node.kind >= 0 for node in nodes):
        return []
    beliefs = infer(nodes, field)
    return [Span(int(p.argmax()), x.start, x.end) for x, p in zip(nodes, beliefs, strict=True)
            if x.kind < 0 and p.argmax() < len(KINDS) and p.max() >= CERTAIN]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in slices(batches, "text", 4 << 20):
        for text in batch.column("text").to_pylist():
            if text and (spans := known_spans(text)):
                nodes = _nodes(text, spans)
                counts.update((x.shape, x.kind, -1) for x in nodes if x.kind >= 0)
                for a, b, similar in _links(nodes):
                    if not similar or min(nodes[a].kind, nodes[b].kind) >= 0:
                        counts[str(similar), nodes[a].kind % (len(KINDS) + 1), nodes[b].kind % (len(KINDS) + 1)] += 1
    yield pa.RecordBatch.from_pylist([{"what": w, "a": a, "b": b, "n": n} for (w, a, b), n in counts.items()], pa.schema(
        [("what", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))


def train(docs: DataFrame) -> Field:
    """A field from all documents, with the matches of the fixed formats as labels."""
    counts = docs.select("text").mapInArrow(_count, "what string, a int, b int, n long").groupBy("what", "a", "b").agg(F.sum("n").alias("n"))
    return make_field({(r.what, r.a, r.b): r.n for r in counts.collect()})


def _each(docs: DataFrame, field: Field, use: Callable, columns: str, drop: tuple[str, ...]) -> DataFrame:
    """``docs`` without ``drop``, with new columns from ``use(text, known spans, added spans)`` of each text."""
    kept = [f for f in docs.schema.fields if f.name not in drop]
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            rows = []
            for text in batch.column("text").to_pylist():
                spans = known_spans(text or "")
                rows.append(use(text, spans, added_spans(text or "", spans, field)))
            new = [pa.array(column, pa.string() if kind == "string" else pa.list_(pa.string())) for column, kind in zip(
                zip(*rows, strict=True), (c.split()[1] for c in columns.split(", ")), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *new], [*(f.name for f in kept), *names])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), columns])
    return docs.mapInArrow(run, fields)


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id, known, added``: spans of each text as arrays of ``kind:start:end`` (code points, end exclusive).

    ``known`` lists the matches of the fixed formats by kind, then start. A
    null text has none; rows are searched one by one, other columns ignored.
    """
    listed = lambda spans: [f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans]
    return _each(docs.select("doc_id", "text"), field, lambda _, known, added: (listed(known), listed(added)),
                 "known array<string>, added array<string>", ("text",))


def mask_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets (null stays null)."""
    def mask(text: str | None, known: list[Span], added: list[Span]) -> tuple[str | None]:
        parts, at = [], 0
        for span in sorted([*known, *added], key=lambda s: (s.start, -s.end)):
            if span.start >= at:
                parts += [text[at:span.start], f"[{KINDS[span.kind]}]"]
            at = max(at, span.end)
        return ("".join([*parts, text[at:]]) if parts else text,)

    return _each(docs, field, mask, "text string", ("text",)).select(docs.columns)


def find_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the fixed formats, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, train(docs))
    count = lambda kind: F.size(F.filter("known", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    order = F.transform(F.concat("known", "added"), lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), F.substring_index(s, ":", 1)).alias("kind"),
        F.split(s, ":")[1].cast("int").alias("start"), s.alias("span")))
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.array_join("known", ","), 256).alias("base_sha256"),
                        F.array_join(F.transform(F.sort_array(order), lambda s: s["span"]), ",").alias("spans"))
