"""Pack the token sequences of documents into as few training sequences as possible."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shufflelens.llm.batches import LOWER, chunk_codes, flat_bytes, ragged, slices
from shufflelens.llm.bin_completion import pack_sizes
from shufflelens.session import cut_lineage
from shufflelens.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"

# Tokens of a training sequence, and the id that ends each document.
CAPACITY = 4096
END_ID = 1

# Encoded words that a task remembers before it starts anew.
REMEMBERED = 1_000_000


# Stands between words that are encoded together.
MARK = "\x01"


class _Words:
    """Token ids of the words met so far."""

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.mark, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.clear()

    def clear(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def add(self, words: list[str]) -> pa.Array:
        """Encode new words, many in one call, and return them in their order; no token spans the white space around a mark."""
        plain = [w for w in words if MARK not in w]
        marked = [w for w in words if MARK in w]
        joined = [f" {MARK} ".join([*plain[i:i + 1000], ""]) for i in range(0, len(plain), 1000)]
        encoded = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate([*encoded, np.zeros(0, np.uint32)])
        marks = np.flatnonzero(ids == self.mark)
        rest = [np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.uint32) for w in marked]
        sizes = np.r_[np.diff(np.r_[-1, marks]) - 1, np.array([len(r) for r in rest], np.int64)]
        added = pa.array([*plain, *marked], pa.string())
        self.known = pa.concat_arrays([self.known, added])
        self.ids = np.concatenate([self.ids, ids[ids != self.mark], *rest])
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(sizes)]
        return added

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in one array, and where each text begins.

        The tokenizer ignores case, drops white space and keeps letters apart
        from full stops and commas, so each distinct word is encoded once. Case
        counts only in the names of special tokens.
        """
        data, bounds = flat_bytes(column)
        codes, firsts, pieces = chunk_codes(data if b"<|" in data.tobytes() else LOWER[data], bounds, b".,")
        words = pc.ascii_ltrim_whitespace(pieces.cast(pa.string()))
        if len(self.known) > REMEMBERED:
            self.clear()
        # Arrow looks all words up at once and holds them in a fraction of the memory of a dictionary.
        before, place = len(self.known), pc.index_in(words, value_set=self.known)
        added = self.add(words.filter(pc.is_null(place)).unique().to_pylist())
        place = pc.coalesce(place, pc.add(pc.index_in(words, value_set=added), before))
        place = np.asarray(place).astype(np.int64)[codes]
        lengths = self.ends[place + 1] - self.ends[place]
        return self.ids[ragged(self.ends[place], lengths)], np.r_[0, np.cumsum(lengths)][firsts]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids``, and ``task, nth``.

    ``tokenizer`` is the JSON text of a word-level tokenizer. Each document
    ends with END_ID; ``ids`` are little-endian unsigned 32-bit integers. A
    piece is the ``nth`` of its length in its ``task``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, met, task = _Words(tokenizer), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in slices(batches, "text", 4 << 20):
            ids, bounds = words.encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], END_ID)
            totals = np.diff(bounds) + 1
            pieces = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), pieces)
            piece = ragged(np.zeros(len(totals), np.int64), pieces)
            start = piece * capacity
            length = np.minimum(totals[row] - start, capacity)
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            nth = np.empty(len(order), np.int64)
            nth[order] = np.arange(len(order)) - np.searchsorted(ordered, ordered) + met[ordered]
            met += np.bincount(length, minlength=capacity + 1)
            ends = np.r_[0, np.cumsum(length)]
            for at in range(0, len(row), 20_000):
                part = slice(at, at + 20_000)
                first, last = ends[at], ends[min(at + 20_000, len(row))]
                bodies = pa.Array.from_buffers(pa.binary(), len(row[part]), [
                    None, pa.py_buffer(((ends[at:at + 20_001] - first) * 4).astype(np.int32)), pa.py_buffer(ids[first:last].astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row[part])), pa.array(piece[part].astype(np.int32)), pa.array(start[part]),
                     pa.array(length[part]), bodies, pa.array(np.full(len(row[part]), task, np.int32)), pa.array(nth[part])],
                    ["doc_id", "piece", "start", "length", "ids", "task", "nth"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, task int, nth long")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``length, task, nth``) with their ``sequence_id`` and ``offset``; every piece is placed.

    Only the number of pieces of each length reaches the driver, at most
    ``capacity`` rows. It fills sequences by bin completion and returns, for
    each length, which ranks go where. ``pieces`` must be stored (checkpointed
    or read from a table), since ranks count rows by task.
    """
    counts = pieces.groupBy("length", "task").count()
    ranked = cut_lineage(counts.selectExpr(
        "length", "task", "count", "sum(count) over (partition by length order by task) - count as before"))
    sizes = {r.length: r.n for r in ranked.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = sorted(pack_sizes(sizes, capacity))
    size, first, _, bins, offset = (np.array(column, np.int64) for column in (zip(*slots, strict=True) if slots else [()] * 5))
    table = pieces.sparkSession.sparkContext.broadcast((size, first, bins, offset))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, bins, offset = table.value
        bounds = np.searchsorted(size, np.arange(capacity + 2))
        for batch in batches:
            length, rank = (np.asarray(batch.column(name)) for name in ("length", "rank"))
            slot = np.empty(len(rank), np.int64)
            for n in np.unique(length):
                own = length == n
                slot[own] = bounds[n] + np.searchsorted(first[bounds[n]:bounds[n + 1]], rank[own], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "rank"),
                 pa.array(bins[slot] + rank - first[slot]), pa.array(offset[slot])],
                [*(n for n in batch.schema.names if n != "rank"), "sequence_id", "offset"])

    kept = [f for f in pieces.schema.fields if f.name not in ("task", "nth")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return pieces.join(ranked.select("length", "task", "before"), ["length", "task"]).select(
        *[f.name for f in kept], (F.col("before") + F.col("nth")).alias("rank")).mapInArrow(
        place, f"{fields}, sequence_id long, offset long")


def read_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> str:
    """The JSON text of the word tokenizer in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return spark.read.text(path, wholetext=True).first().value


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Documents longer than ``capacity`` tokens are cut, shorter ones stay
    whole. A null text counts as empty and is its end id alone. Repeated rows
    are packed one by one; other columns are ignored.
    """
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(cut_lineage(pieces), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packing of all documents."""
    return pack_documents(read_table(spark, tables_dir, "documents"), read_tokenizer(spark))
