"""Aggregated container log archives, read in place as one row per log line.

A node manager uploads one archive per application and machine to
``<root>/<application>/<machine>``. The archive is a TFile: a block-compressed
file of keyed records (BCFile layout, all integers big-endian):

* the file ends with the offset of the meta index (8 bytes), a version
  (4 bytes) and a 16-byte magic number;
* the meta index lists named meta blocks with their codec and region
  (offset, stored size, raw size);
* the meta block ``BCFile.index`` names the data blocks' codec and regions;
* a data block holds whole records: a key, then the value in length-prefixed
  chunks (a negative length means more chunks follow).

Each container is one record keyed by its id; its value holds, per log file,
the file name, the byte count as decimal text and the bytes. Records keyed
``VERSION``, ``APPLICATION_OWNER`` or ``APPLICATION_ACL`` are bookkeeping.

Work splits by file and data block: executors read the block indexes and
then decode one block per task. A block is decompressed and parsed as a stream and
lines are emitted in Arrow batches, so a container with a huge log never has
to fit in memory at once.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_SCHEMA = ("application string, machine string, container string, log_file string, "
                  "line_no bigint, line string")

# Keys of the bookkeeping records that carry no container log.
RESERVED_KEYS = frozenset({"VERSION", "APPLICATION_OWNER", "APPLICATION_ACL"})

MAGIC = bytes.fromhex("d111d36891b5d7b639df414092bae150")
TRAILER_SIZE = 8 + 4 + len(MAGIC)
DATA_INDEX = "data:BCFile.index"
BATCH_ROWS = 8192


class UnknownCodecError(ValueError):
    """An archive block uses a compression this reader does not support."""


# --- byte-level helpers ---------------------------------------------------

def read_vlong(buf: bytes, pos: int) -> tuple[int, int]:
    """Decode one variable-length integer (TFile encoding) at ``pos``; return value and new position."""
    first = struct.unpack_from(">b", buf, pos)[0]
    pos += 1
    if first >= -32:
        return first, pos
    if first >= -72:
        return ((first + 52) << 8) | buf[pos], pos + 1
    if first >= -104:
        return ((first + 88) << 16) | int.from_bytes(buf[pos:pos + 2], "big"), pos + 2
    if first >= -120:
        return ((first + 112) << 24) | int.from_bytes(buf[pos:pos + 3], "big"), pos + 3
    size = first + 129
    return int.from_bytes(buf[pos:pos + size], "big", signed=True), pos + size


def read_string(buf: bytes, pos: int) -> tuple[str | None, int]:
    length, pos = read_vlong(buf, pos)
    if length < 0:
        return None, pos
    return buf[pos:pos + length].decode("utf-8"), pos + length


@dataclass(frozen=True)
class Region:
    offset: int
    stored: int
    raw: int


def _read_region(buf: bytes, pos: int) -> tuple[Region, int]:
    offset, pos = read_vlong(buf, pos)
    stored, pos = read_vlong(buf, pos)
    raw, pos = read_vlong(buf, pos)
    return Region(offset, stored, raw), pos


def _decompressor(codec: str):
    if codec == "none":
        return None
    if codec == "gz":
        return zlib.decompressobj(47)  # zlib or gzip header, detected
    raise UnknownCodecError(f"unsupported log archive codec {codec!r}; supported: none, gz")


# --- file access ----------------------------------------------------------

def _open(path: str):
    if "://" in path and not path.startswith("file:"):
        import pyarrow.fs as pafs
        fs, inner = pafs.FileSystem.from_uri(path)
        return fs.open_input_file(inner)
    return open(path.removeprefix("file:"), "rb")


def _read_at(handle, offset: int, size: int) -> bytes:
    handle.seek(offset)
    return handle.read(size)


def _file_size(handle) -> int:
    handle.seek(0, os.SEEK_END)
    return handle.tell()


def data_blocks(path: str) -> tuple[str, list[Region]]:
    """Codec and regions of the data blocks of one archive, from its trailer and indexes."""
    with _open(path) as fh:
        size = _file_size(fh)
        trailer = _read_at(fh, size - TRAILER_SIZE, TRAILER_SIZE)
        if trailer[-len(MAGIC):] != MAGIC:
            raise ValueError(f"{path} is not a log archive (bad magic number)")
        meta_offset = struct.unpack(">q", trailer[:8])[0]
        meta = _read_at(fh, meta_offset, size - TRAILER_SIZE - meta_offset)
        count, pos = read_vlong(meta, 0)
        entries = {}
        for _ in range(count):
            name, pos = read_string(meta, pos)
            codec, pos = read_string(meta, pos)
            region, pos = _read_region(meta, pos)
            entries[name] = (codec, region)
        if DATA_INDEX not in entries:
            raise ValueError(f"{path} has no data block index")
        codec, region = entries[DATA_INDEX]
        stored = _read_at(fh, region.offset, region.stored)
    dec = _decompressor(codec)
    index = stored if dec is None else dec.decompress(stored) + dec.flush()
    data_codec, pos = read_string(index, 0)
    _decompressor(data_codec)  # fail early on an unknown codec
    n, pos = read_vlong(index, pos)
    regions = []
    for _ in range(n):
        r, pos = _read_region(index, pos)
        regions.append(r)
    return data_codec, regions


# --- streaming record parser ----------------------------------------------

class _Stream:
    """Sequential reads over a (possibly compressed) block, decompressing on demand."""

    def __init__(self, handle, region: Region, codec: str, chunk: int = 1 << 20):
        self._fh = handle
        self._left = region.stored
        self._dec = _decompressor(codec)
        self._chunk = chunk
        self._buf = bytearray()
        self._pos = 0
        handle.seek(region.offset)

    def _fill(self, need: int) -> bool:
        while len(self._buf) - self._pos < need:
            if self._left <= 0:
                if self._dec is not None:
                    tail = self._dec.flush()
                    self._dec = None
                    if tail:
                        self._buf += tail
                        continue
                return False
            data = self._fh.read(min(self._chunk, self._left))
            if not data:
                return False
            self._left -= len(data)
            if self._pos > (1 << 22):
                del self._buf[:self._pos]
                self._pos = 0
            self._buf += data if self._dec is None else self._dec.decompress(data)
        return True

    def at_end(self) -> bool:
        return not self._fill(1)

    def read(self, n: int) -> bytes:
        if not self._fill(n):
            raise EOFError("log archive block ends inside a record")
        out = bytes(self._buf[self._pos:self._pos + n])
        self._pos += n
        return out

    def vlong(self) -> int:
        first = struct.unpack(">b", self.read(1))[0]
        if first >= -32:
            return first
        if first >= -72:
            return ((first + 52) << 8) | self.read(1)[0]
        if first >= -104:
            return ((first + 88) << 16) | int.from_bytes(self.read(2), "big")
        if first >= -120:
            return ((first + 112) << 24) | int.from_bytes(self.read(3), "big")
        return int.from_bytes(self.read(first + 129), "big", signed=True)


class _Value:
    """The chunked value of one record as a byte stream."""

    def __init__(self, stream: _Stream):
        self._s = stream
        self._left = 0
        self._last = False
        self._next_chunk()

    def _next_chunk(self) -> None:
        n = self._s.vlong()
        self._last = n >= 0
        self._left = abs(n)

    def read(self, n: int) -> bytes:
        out = bytearray()
        while len(out) < n:
            if self._left == 0:
                if self._last:
                    raise EOFError("log archive value ends early")
                self._next_chunk()
                continue
            take = min(n - len(out), self._left)
            out += self._s.read(take)
            self._left -= take
        return bytes(out)

    def exhausted(self) -> bool:
        while self._left == 0 and not self._last:
            self._next_chunk()
        return self._left == 0 and self._last

    def skip_rest(self) -> None:
        while not self.exhausted():
            take = min(self._left, 1 << 20)
            self._s.read(take)
            self._left -= take


def _utf(value: _Value) -> str:
    length = int.from_bytes(value.read(2), "big")
    return value.read(length).decode("utf-8", "replace")


def _lines_of_entry(value: _Value, size: int, piece: int = 1 << 20) -> Iterator[str]:
    """Lines of one log file of ``size`` bytes, each without its '\\n'."""
    rest = b""
    left = size
    while left > 0:
        data = value.read(min(piece, left))
        left -= len(data)
        parts = (rest + data).split(b"\n")
        rest = parts.pop()
        for p in parts:
            yield p.decode("utf-8", "replace")
    if rest:
        yield rest.decode("utf-8", "replace")


def read_block(path: str, application: str, machine: str, codec: str, region: Region) -> Iterator[pa.RecordBatch]:
    """All log lines of one data block as Arrow batches."""
    cols = {k: [] for k in ("application", "machine", "container", "log_file", "line_no", "line")}

    def flush():
        batch = pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)
        for v in cols.values():
            v.clear()
        return batch

    with _open(path) as fh:
        stream = _Stream(fh, region, codec)
        while not stream.at_end():
            key_len = stream.vlong()
            key = stream.read(key_len)
            container = key[2:2 + int.from_bytes(key[:2], "big")].decode("utf-8", "replace")
            value = _Value(stream)
            if container in RESERVED_KEYS:
                value.skip_rest()
                continue
            while not value.exhausted():
                log_file = _utf(value)
                size = int(_utf(value))
                for no, line in enumerate(_lines_of_entry(value, size), start=1):
                    cols["application"].append(application)
                    cols["machine"].append(machine)
                    cols["container"].append(container)
                    cols["log_file"].append(log_file)
                    cols["line_no"].append(no)
                    cols["line"].append(line)
                    if len(cols["line"]) >= BATCH_ROWS:
                        yield flush()
    if cols["line"]:
        yield flush()


_ARROW_SCHEMA = pa.schema([("application", pa.string()), ("machine", pa.string()), ("container", pa.string()),
                           ("log_file", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


_BLOCK_SCHEMA = ("path string, application string, machine string, codec string, "
                 "offset bigint, stored bigint, raw bigint")


def _index_archives(batches):
    """Executor side: the data blocks of each listed archive file."""
    for batch in batches:
        out = {k: [] for k in ("path", "application", "machine", "codec", "offset", "stored", "raw")}
        for path in batch.column("path").to_pylist():
            parts = path.rstrip("/").split("/")
            codec, regions = data_blocks(path)
            for r in regions:
                out["path"].append(path)
                out["application"].append(parts[-2])
                out["machine"].append(parts[-1])
                out["codec"].append(codec)
                out["offset"].append(r.offset)
                out["stored"].append(r.stored)
                out["raw"].append(r.raw)
        yield pa.RecordBatch.from_pydict(out)


def _decode_blocks(batches):
    """Executor side: the log lines of each data block, streamed in Arrow batches."""
    for batch in batches:
        for row in batch.to_pylist():
            yield from read_block(row["path"], row["application"], row["machine"], row["codec"],
                                  Region(row["offset"], row["stored"], row["raw"]))


def _bytes(text: str) -> int:
    """A Spark byte-size setting such as ``134217728b`` or ``128m`` in bytes."""
    text = text.strip().lower().removesuffix("b")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def read_log_archives(spark: SparkSession, root: str, application: str | None = None) -> DataFrame:
    """Read every archive ``<root>/<application>/<machine>`` into one row per log line.

    With ``application``, archives of other applications are not opened.

    Spark lists the files (their content is not read at listing), executors
    read each file's block index, and the blocks are spread over tasks by
    (file, offset) and decoded there, so neither the listing nor the
    decoding passes through one process. The block list (one small row per
    data block) is summed to size the spread at about
    ``spark.sql.files.maxPartitionBytes`` of raw log per task; an unknown
    codec fails the read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path").filter(~F.element_at(F.split("path", "/"), -1).rlike(r"^[._]")))
    if application is not None:
        files = files.filter(F.element_at(F.split("path", "/"), -2) == application)
    blocks = files.mapInArrow(_index_archives, _BLOCK_SCHEMA).cache()
    stats = blocks.agg(F.count(F.lit(1)).alias("n"), F.sum("raw").alias("raw")).first()
    if not stats["n"]:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    # About maxPartitionBytes of raw log per task, at least one task per core,
    # never more tasks than blocks.
    per_task = _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes", "128m"))
    tasks = min(stats["n"], max(spark.sparkContext.defaultParallelism, -(-stats["raw"] // per_task)))
    return blocks.repartition(tasks, "path", "offset").mapInArrow(_decode_blocks, ARCHIVE_SCHEMA)
