"""Remove passages that a corpus holds more than once."""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.llm.batches import attach, chunk_codes, flat_bytes, ragged, slices
from shufflelens.llm.repeats import repeated_spans
from shufflelens.tables import read_table

# A string of this many bytes that occurs twice is a repeat.
REPEAT_BYTES = 400


# Bytes that stand for a word where repeats are measured in words.
TOKEN_BYTES = 4

# Signs around a word that do not make it another word.
SIGNS = string.punctuation + string.whitespace + "“”„‘’‚«»‹›…–—¡¿·、。，．！？：；（）「」『』【】《》"

# Scripts without spaces between words (Thai to Lao, Burmese, Khmer, kana, Han): each character counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_PARTS = re.compile(f"[{_UNSPACED}]|[^{_UNSPACED}]+")


def _words_in(piece: str) -> list[tuple[int, int]]:
    """Where each word of a piece without inner white space begins, in bytes, and a number for it."""
    parts = [(m.start(), m[0].strip(SIGNS)) for m in _PARTS.finditer(piece)]
    parts = [p for p in parts if p[1]] or [(0, word) for word in [piece.strip()] if word]
    return [(len(piece[:at].encode()), int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little"))
            for at, word in parts]


def _words(data: np.ndarray, bounds: np.ndarray, known: dict[bytes, list[tuple[int, int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all words (rows of TOKEN_BYTES bytes, none 0xFF), where each begins, and the first word of each text.

    A word reaches to the next one. ``known`` keeps the words of pieces already seen.
    """
    codes, firsts, pieces = chunk_codes(data, bounds)
    if len(known) > 100_000:
        known.clear()
    found = []
    for piece in pieces.to_pylist():
        if piece not in known:
            known[piece] = _words_in(piece.decode())
        found.append(known[piece])
    counts = np.array([len(f) for f in found], np.int64)
    offsets = np.array([at for f in found for at, _ in f], np.int64)
    numbers = np.array([n for f in found for _, n in f], np.uint64)
    tokens = np.column_stack([numbers // np.uint64(255**i) % np.uint64(255) for i in range(TOKEN_BYTES)]).astype(np.uint8)
    lengths = np.diff(flat_bytes(pieces)[1])[codes]
    which = ragged((np.cumsum(counts) - counts)[codes], counts[codes])
    starts = np.repeat(np.cumsum(lengths) - lengths, counts[codes]) + offsets[which]
    return tokens[which], starts, np.r_[0, np.cumsum(counts[codes])][firsts]


def _word_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with each body as the tokens of its words."""
    known: dict[bytes, list[tuple[int, int]]] = {}
    for batch in slices(batches, "body", 1 << 20):
        tokens, _, firsts = _words(*flat_bytes(batch.column("body")), known)
        body = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
            None, pa.py_buffer((firsts * TOKEN_BYTES).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(tokens))])
        yield pa.RecordBatch.from_arrays([body if n == "body" else batch.column(n) for n in batch.schema.names], batch.schema.names)


def _cut(batches: Iterator[pa.RecordBatch], width: int, by_words: bool) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, list[tuple[int, int]]] = {}
    for batch in slices(batches, "_text", 4 << 20):
        data, bounds = flat_bytes(batch.column("_text"))
        copies, spans = batch.column("_copies").to_pylist(), batch.column("_spans").to_pylist()
        kept, removed, pieces = [], [], []
        for row, (copied, found) in enumerate(zip(copies, spans, strict=True)):
            body = data[bounds[row]:bounds[row + 1]]
            size = len(body)
            if by_words and (found or copied):
                starts = _words(body, np.array([0, len(body)]), known)[1]
                size, edges = len(starts), [*starts.tolist(), len(body)]
                # A span may reach into a neighbouring word whose token happens to begin or end alike.
                found = [{"start": edges[-(-s["start"] // TOKEN_BYTES)], "end": edges[s["end"] // TOKEN_BYTES]} for s in found or []]
            if copied and copied > 1 and size >= width:
                found = [{"start": 0, "end": len(body)}]
            if found:
                change = np.zeros(len(body) + 1, np.int32)
                np.add.at(change, [s["start"] for s in found], 1)
                np.add.at(change, [s["end"] for s in found], -1)
                gone = np.cumsum(change[:-1]) > 0
                pieces.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                removed.append(int(gone.sum()))
                kept.append(body[~gone].tobytes())
            else:
                pieces.append(0)
                removed.append(0)
                kept.append(body.tobytes())
        names = [n for n in batch.schema.names if not n.startswith("_")]
        yield pa.RecordBatch.from_arrays(
            [batch.column(n) for n in names] + [
                pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(pieces, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()) if by_words else pa.array(kept, pa.binary())],
            [*names, "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, width: int = REPEAT_BYTES, columns: tuple[str, ...] = ("doc_id",), by_words: bool = False,
                   **limits) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text without its repeated passages.

    A byte goes if a ``width``-byte string that covers it also starts anywhere
    else, in the same text or another; every occurrence goes. ``kept`` holds
    the remaining bytes; a cut may split a character. With ``by_words``, runs
    of ``width`` words are looked for instead, whatever white space or
    punctuation stands around the words; whole words go and ``kept`` is a
    string. ``columns`` are returned as well. Null texts count as empty;
    repeated rows are texts like any other; other columns are ignored.
    """
    texts = docs.select(*columns, F.col("doc_id").alias("_doc"), F.coalesce("text", F.lit("")).alias("_text"))
    keyed = texts.withColumn("_id", F.unhex(F.md5("_text")))
    bodies = keyed.select(F.col("_id").alias("key"), F.col("_doc").cast("long").alias("owner"), F.col("_text").cast("binary").alias("body"))
    marks = repeated_spans(bodies, width * TOKEN_BYTES if by_words else width, **limits, **({"prepare": _word_streams} if by_words else {}))
    marks = marks.select(F.col("key").alias("_id"), F.col("copies").alias("_copies"), F.col("spans").alias("_spans"))
    marked = attach(keyed, marks, "_id", F.coalesce(F.size("_spans"), F.lit(0)) * 8 + 40)
    fields = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in columns)
    return marked.select(*columns, "_text", "_copies", "_spans").mapInArrow(
        lambda b: _cut(b, width, by_words),
        f"{fields}, n_bytes long, n_removed long, n_spans long, kept {'string' if by_words else 'binary'}")


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``remove_repeats`` cuts from every document, with the SHA-256 of the bytes that stay."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
