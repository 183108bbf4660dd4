"""Byte-level BPE through sentencepiece: a model serialised from a rank file, encoding and decoding."""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.llm.batches import slices
from shufflelens.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Matches of this pattern are encoded one by one.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b stands in the model's pieces as the character BYTE_BASE + b.
BYTE_BASE = 0x100
_AS_CHARACTERS = {b: BYTE_BASE + b for b in range(256)}

# Encoded pre-tokens that a task remembers before it starts anew.
REMEMBERED = 300_000


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ids."""
    lines = (row.value.split() for row in spark.read.text(path).collect())
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line for line in lines if line))
    return [token for _, token in ranked]


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field: a varint, a float or a length-prefixed value."""
    def varint(n: int) -> bytes:
        out = bytearray()
        n &= 2**64 - 1
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value)


def build_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ``i`` is token ``i``.

    A piece scores the negative of its rank, so the pair with the lowest rank
    merges first; the text is taken as it is (identity normalisation, no added
    or escaped spaces). The unknown piece that the format asks for comes last.
    """
    pieces = [_field(1, _field(1, token.decode("latin-1").translate(_AS_CHARACTERS).encode()) + _field(2, -float(rank)) + _field(3, 1))
              for rank, token in enumerate(tokens)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens)) + b"".join(_field(n, -1) for n in (41, 42, 43))
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normalizer)


class _Encoder(dict):
    """Pre-tokens to their ids as little-endian unsigned 32-bit integers; encodes what it does not hold."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = {self.model.id_to_piece(i): i for i in range(self.model.get_piece_size() - 1)}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        mapped = piece.encode().decode("latin-1").translate(_AS_CHARACTERS)
        ids = [self.whole[mapped]] if mapped in self.whole else self.model.encode(mapped)
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids``: the token ids of each whole text, as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens. Rows are encoded one by one; other
    columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = _Encoder(model), regex.compile(PRE_TOKENS)
        for batch in slices(batches, "text", 8 << 20):
            ids = [b"".join(map(encoder.__getitem__, split.findall(text or ""))) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_ids(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes for which the ids stand (null ids: null)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", 8 << 20):
            texts = [None if ids is None else b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")


def round_trip_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    tokens = read_ranks(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), build_model(tokens)), tokens)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
