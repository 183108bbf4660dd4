"""Ids against the tiktoken library, and exact round trips, on small texts made up for the test."""

import os
import random
import struct

import tiktoken

from shufflelens.llm.byte_bpe import PRE_TOKENS, RANK_FILE, build_model, decode_ids, encode_texts, read_ranks


def test_same_ids_as_tiktoken_and_exact_round_trip(spark):
    tokens = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    plain = tiktoken.Encoding("own", pat_str=PRE_TOKENS, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng = random.Random(8)
    marks = [" ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", " ", "　", "​", "\0", "'ll", "'S", "é", "é", "ß", "中文",
             "\U0001f469‍\U0001f680", "½", "٣", "12", "<unk>", "<|endoftext|>", "▁", "...", "Ābc", "thing", "réeau"]
    texts = [None, "", " ", "a" * 3000, " " * 500] + ["".join(rng.choice(marks) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = {r.doc_id: r for r in decode_ids(encode_texts(docs, build_model(tokens)), tokens).collect()}
    for i, text in enumerate(texts):
        ids = rows[i].ids
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == plain.encode_ordinary(text or ""), repr(text)
        assert bytes(rows[i].decoded) == (text or "").encode()
    assert encode_texts(docs.limit(0), build_model(tokens)).collect() == []
