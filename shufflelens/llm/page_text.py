"""Extract the main text of web pages, without what a host repeats from page to page."""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shufflelens.llm.batches import attach, slices
from shufflelens.llm.repeats import repeated_spans
from shufflelens.session import cut_lineage
from shufflelens.tables import read_table

# Words in a row that two pages of a host must share for the run to be boilerplate.
RUN_WORDS = 5

# Bytes by which a word stands in the token stream of its host.
TOKEN_BYTES = 4

# Elements that hold the article, that never belong to it, whose content is no text, and that end a block.
ARTICLE = frozenset("article main".split())
ASIDE = frozenset("nav footer aside form head button select textarea dialog menu noscript template svg math iframe object audio video".split())
RAW = frozenset("script style".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTAINERS = (BLOCK | ASIDE) - VOID - frozenset("p li dd dt option td th tr h1 h2 h3 h4 h5 h6".split())

# Words in a class, id or role that mark an element as no part of the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu modal nav navbar navigation newsletter notice popup promo promotion related replies respond share sharing "
    "sidebar social sponsor sponsored subscribe widget".split())

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>?""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """One block of text, whether it stands in the article, and whether its element is marked as no part of it."""

    text: str
    article: bool
    marked: bool


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order, character references decoded and white space made single."""
    blocks, parts = [], []
    # Open containers: name, inside an article, marked.
    stack = [("", False, False)]

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, *stack[-1][1:]))
            parts.clear()

    at = 0
    while at < len(page):
        tag = _MARKUP.search(page, at)
        parts.append(page[at:tag.start()] if tag else page[at:])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in RAW and not tag[1]:
            close = re.compile(f"</{name}", re.I).search(page, at)
            at = close.start() if close else len(page)
        elif name == "br":
            parts.append(" ")
        if name in BLOCK or name in CONTAINERS:
            end_block()
        if name in CONTAINERS and tag[1]:
            if any(name == open_ for open_, *_ in stack):
                while stack[-1][0] != name:
                    stack.pop()
                stack.pop()
        elif name in CONTAINERS:
            _, article, marked = stack[-1]
            names = {w for m in _NAMES.finditer(tag[3]) for w in _WORD.findall(m[1].lower())}
            marked |= name in ASIDE or (name == "header" and not article) or (name not in ("html", "body") and not names.isdisjoint(MARKS))
            stack.append((name, article or name in ARTICLE, marked))
    end_block()
    return blocks


def _stream(host: str, texts: list[str], known: dict[tuple[str, str], bytes]) -> bytes:
    """The words as tokens of their host, a few bytes each (none of them 0xFF)."""
    for text in texts:
        for word in text.split():
            if (host, word) not in known:
                code = int.from_bytes(hashlib.blake2b(f"{host} {word}".encode(), digest_size=TOKEN_BYTES).digest(), "little")
                known[host, word] = bytes(code >> 7 * i & 127 for i in range(TOKEN_BYTES))
    return b"".join(known[host, word] for text in texts for word in text.split())


_PARSED = "key binary, stream binary, blocks array<struct<text:string,fixed:boolean,start:int,end:int>>"


def _parse(batches: Iterator[pa.RecordBatch], kept: list[str]) -> Iterator[pa.RecordBatch]:
    """Blocks of each page: ``fixed`` says whether they stay or go whatever repeats, ``start, end`` is their place in the stream."""
    known: dict[tuple[str, str], bytes] = {}
    for batch in slices(batches, "html", 4 << 20):
        if len(known) > 200_000:
            known.clear()
        keys, streams, listed = [], [], []
        for url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True):
            host = re.sub(r"^[^/]*//|[/?#].*", "", url or "", flags=re.S).lower()
            blocks = blocks_of(page or "")
            loose = [b.text for b in blocks if b.marked or not b.article]
            ends = iter(np.cumsum([len(t.split()) for t in loose]).tolist())
            at, row = 0, []
            for text, article, marked in blocks:
                if marked or not article:
                    end = next(ends)
                    row.append({"text": None if marked else text, "fixed": False if marked else None,
                                "start": at * TOKEN_BYTES, "end": end * TOKEN_BYTES})
                    at = end
                else:
                    row.append({"text": text, "fixed": True, "start": 0, "end": 0})
            keys.append(hashlib.md5("\n".join([host, *(b.text for b in blocks)]).encode()).digest())
            streams.append(_stream(host, loose, known))
            listed.append(row)
        kind = pa.list_(pa.struct([("text", pa.string()), ("fixed", pa.bool_()), ("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(keys, pa.binary()), pa.array(streams, pa.binary()),
                                          pa.array(listed, kind)], [*kept, "key", "stream", "blocks"])


def extract_text(pages: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``page_id, url, text``: the blocks of each page's article, joined by line breaks.

    Text outside the article element (or anywhere, if a page has none) joins
    the token stream of its host. Suffix arrays over these streams find runs
    of ``run_words`` words or more that distinct pages share; blocks mostly
    covered by such runs go, and so do elements marked as menus, adverts,
    comments and the like. Exact copies of a page count as one page. Null and
    empty pages give an empty text; other columns are ignored.
    """
    fields = ", ".join(f"{n} {pages.schema[n].dataType.simpleString()}" for n in ("page_id", "url"))
    parsed = pages.select("page_id", "url", "html").mapInArrow(lambda b: _parse(b, ["page_id", "url"]), f"{fields}, {_PARSED}")
    streams = cut_lineage(parsed.filter(F.octet_length("stream") > 0).groupBy("key").agg(
        F.min("page_id").cast("long").alias("owner"), F.first("stream").alias("body"),
        F.max(F.exists("blocks", lambda b: b["fixed"].isNull())).alias("open")))
    spans = repeated_spans(streams.select("key", "owner", "body"), run_words * TOKEN_BYTES)
    wanted = spans.join(streams.filter("open").select("key"), "key", "left_semi").select("key", "spans")
    marked = attach(parsed.drop("stream"), wanted, "key", F.size("spans") * 8 + 40)
    shared = lambda b: F.exists(F.coalesce("spans", F.array()), lambda s: 2 * (
        F.least(s["end"], b["end"]) - F.greatest(s["start"], b["start"])) >= b["end"] - b["start"])
    kept = F.filter("blocks", lambda b: F.coalesce(b["fixed"], ~shared(b)))
    return marked.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))


def extract_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
