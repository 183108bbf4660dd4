"""Packing against the whole-text tokenizer and the least possible number of sequences, on texts made up for the test."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shufflelens.llm.bin_completion import fewest_bins, least_bins, pack_sizes
from shufflelens.llm.packing import TOKENIZER_FILE, pack_documents, read_tokenizer


def test_every_piece_has_its_tokens_and_its_place(spark):
    rng = random.Random(9)
    marks = [" ", "  ", "\n", "\t", "\x1c", "\x01", "\xa0", "\x85", "'s", "'LL ", "é", "é", "́", "ΑΣ", "İ", "中文", "12", "...", "Thing",
             " the ", "\U0001f600", "<|startoftext", " "]
    texts = [None, "", " \n "] + ["".join(rng.choice(marks) for _ in range(rng.randint(1, 90))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    rows = pack_documents(docs, read_tokenizer(spark), capacity=40).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    expected = {}
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        for k in range(0, len(ids), 40):
            expected[i, k // 40] = (k, len(ids[k:k + 40]), zlib.crc32(np.array(ids[k:k + 40], "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 40
    assert len(filled) <= -(-sum(r.length for r in rows) // 40) + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer(spark)).collect() == []


def test_bins_are_as_few_as_the_best_packing():
    def best(items, capacity):
        for n in range(1, len(items) + 1):
            room = [capacity] * n

            def fits(i):
                if i == len(items):
                    return True
                for b in {r: k for k, r in enumerate(room)}.values():
                    if room[b] >= items[i]:
                        room[b] -= items[i]
                        if fits(i + 1):
                            return True
                        room[b] += items[i]
                return False
            if fits(0):
                return n
        return 0

    rng = random.Random(10)
    extra = 0
    for _ in range(150):
        items = sorted((rng.randint(1, 30) for _ in range(rng.randint(0, 9))), reverse=True)
        slots = pack_sizes({s: items.count(s) for s in items}, 30)
        assert sorted(s.size for s in slots for _ in range(s.first, s.stop)) == sorted(items)
        extra += max((s.bin + s.stop - s.first for s in slots), default=0) - best(items, 30)
    assert extra == 0


def test_a_wasteful_first_filling_can_need_fewer_bins():
    """The best fit around 3072 is 614 + 409, which others need more; the least waste overall comes from 819."""
    counts = {3072: 1000, 1638: 1000, 819: 1000, 614: 1000, 409: 1000, 1843: 3000}
    slots = pack_sizes(counts, 4096)
    assert sum(s.stop - s.first for s in slots) == 8000
    assert max(s.bin + s.stop - s.first for s in slots) == 3000


def test_no_packing_goes_below_the_bound():
    rng = random.Random(11)
    for _ in range(300):
        items = [rng.randint(1, 30) for _ in range(rng.randint(1, 30))]
        counts = {s: items.count(s) for s in items}
        bound = least_bins(counts, 30)
        assert -(-sum(items) // 30) <= bound <= sum(times for _, times in fewest_bins(counts, 30))
