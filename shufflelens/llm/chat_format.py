"""Conversations as single training texts, with the parts that count for the loss.

A turn becomes ``<|start|>role<|message|>text<|end|>``. Control strings inside
roles and texts (these marks and those of other common chat templates) get a
backslash behind their first character, so a text can never open or close a
turn; strings that already hold such backslashes get one more, so reading
takes back exactly what writing added.

A batch of turns is assembled column by column: the lengths of all segments give
their places in the output, and marks, roles and texts are copied there into one
buffer that becomes the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shufflelens.llm.batches import flat_bytes, ragged, slices
from shufflelens.llm.expressions import let

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

# Strings that a chat template or tokenizer may treat as control tokens. Each has '<' or '[' at its start only.
CONTROL = (START, MESSAGE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = rf"([<\[])(\\*(?:{_TAILS}))"
_ESCAPED = rf"([<\[])\\(\\*(?:{_TAILS}))"

# Bytes of text that are assembled at a time, about.
SLICE_BYTES = 8 << 20

_FORMATTED = "conv_id long, formatted string, loss array<struct<start:long,length:long>>"


def escape(texts: pa.Array) -> pa.Array:
    """``texts`` (null: empty) with their control strings broken up."""
    texts = pc.fill_null(texts, "")
    return pc.replace_substring_regex(texts, _PLAIN, r"\1\\\2") if pc.any(pc.match_substring_regex(texts, _PLAIN)).as_py() else texts


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _copy(out: np.ndarray, places: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> None:
    """Scatter the values between ``bounds`` of ``data`` to their ``places``, some megabytes of indices at a time."""
    start = 0
    while start < len(places):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + (SLICE_BYTES >> 2), "right")) - 1)
        begin, end = bounds[start], bounds[stop]
        if stop == start + 1:
            out[places[start]:places[start] + end - begin] = data[begin:end]
        else:
            out[ragged(places[start:stop], np.diff(bounds[start:stop + 1]))] = data[begin:end]
        start = stop


def assemble(turns: pa.Table, first: np.ndarray, trained: str) -> pa.RecordBatch:
    """One row per conversation; ``first`` holds the first turn of each, turns are in order."""
    roles, texts = (escape(turns.column(c).combine_chunks().cast(pa.large_string())) for c in ("role", "text"))
    (role_data, role_bounds), (text_data, text_bounds) = flat_bytes(roles), flat_bytes(texts)
    segments = np.empty((turns.num_rows, 5), np.int64)
    segments[:, 0], segments[:, 2], segments[:, 4] = len(START), len(MESSAGE), len(END)
    segments[:, 1], segments[:, 3] = np.diff(role_bounds), np.diff(text_bounds)
    ends = np.cumsum(segments.ravel())
    places = (ends - segments.ravel()).reshape(segments.shape)
    out = np.empty(ends[-1], np.uint8)
    for column, mark in ((0, START), (2, MESSAGE), (4, END)):
        out[places[:, column, None] + np.arange(len(mark))] = np.frombuffer(mark.encode(), np.uint8)
    _copy(out, places[:, 1], role_data, role_bounds)
    _copy(out, places[:, 3], text_data, text_bounds)

    begins = places[first, 0]
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(begins, ends[-1])), pa.py_buffer(out))
    counted = np.flatnonzero(np.asarray(pc.fill_null(pc.equal(turns.column("role"), trained), False).combine_chunks().to_numpy(zero_copy_only=False)))
    owner = np.searchsorted(first, counted, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(places[counted, 3] - begins[owner]), pa.array(segments[counted, 3])], ["start", "length"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)), spans)
    ids = turns.column("conv_id").combine_chunks().take(pa.array(first))
    return pa.RecordBatch.from_arrays([ids, formatted.cast(pa.string()), loss], ["conv_id", "formatted", "loss"])


def _assembler(trained: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        first: list[np.ndarray] = []
        rows, last = 0, None

        def finish() -> pa.RecordBatch:
            return assemble(pa.Table.from_batches(waiting), np.concatenate(first), trained)

        for batch in slices(batches, "text", SLICE_BYTES):
            ids = batch.column("conv_id")
            known, null = np.asarray(pc.fill_null(ids, 0)), np.asarray(ids.is_null().to_numpy(zero_copy_only=False))
            begins = np.append(True, (known[1:] != known[:-1]) | (null[1:] != null[:-1]))
            begins[0] = last != (known[0], null[0])
            last = known[-1], null[-1]
            starts = np.flatnonzero(begins)
            if len(starts):
                # All conversations but the last one of the batch are complete.
                if starts[-1]:
                    waiting.append(batch.slice(0, starts[-1]))
                    first.append(starts[:-1] + rows)
                if waiting:
                    yield finish()
                waiting, first, rows = [batch.slice(starts[-1])], [np.zeros(1, np.int64)], batch.num_rows - int(starts[-1])
            else:
                waiting.append(batch)
                rows += batch.num_rows
        if waiting:
            yield finish()

    return run


def format_chats(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss`` for each conversation of ``turns`` (``conv_id, turn, role, text``).

    ``loss`` lists where the texts of role ``trained`` stand in ``formatted``, in
    UTF-8 bytes from 0, marks not included. Turns are ordered by ``turn`` (null
    first), those with one number by role and text; repeated rows stay. Null
    roles and texts count as empty, turns with a null id are one conversation.
    Only the rows of one conversation meet in a task, as they make up one text.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").cast("string").alias("role"), "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_assembler(trained), _FORMATTED)


def read_turns(formatted: Column) -> Column:
    """The ``role, text`` structs that a formatted conversation was made from."""
    pieces = F.split(formatted, re.escape(END))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda piece: let(
        F.split(piece, re.escape(MESSAGE)), lambda parts: F.struct(
            unescape(F.substr(parts[0], F.lit(len(START) + 1))).alias("role"), unescape(parts[1]).alias("text"))))


def read_trained(formatted: Column, loss: Column) -> Column:
    """The texts that count for the loss, read from their places."""
    return let(formatted.cast("binary"), lambda data: F.transform(loss, lambda span: unescape(
        F.substr(data, (span["start"] + 1).cast("int"), span["length"].cast("int")).cast("string"))))
