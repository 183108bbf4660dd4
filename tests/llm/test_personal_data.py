"""Spans of personal data against plain regular expressions; all addresses and numbers are made up for the test."""

import random
import re
import time

from shufflelens.llm.personal_data import Span, added_spans, find_personal_data, known_spans, make_field, mask_personal_data, train


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n // 10 + n % 10
    return total % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_known_formats():
    rng = random.Random(13)
    parts = ["a", "b.c", "@", "@", ".", "-", "+", "+1", "1", "25", "256", "0255", " ", "(", ")", "4111111111111111", "555-2748", "é", "\n", "٣"]
    texts = ["", "a@b.c@d.e", "x@y@z.w", "1.2.3.4.5.6.7.8", "0000000001.2.3.4", "9" * 6000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(20_000)]
    for text in texts:
        if len(text) < 4000:
            assert known_spans(text) == plain_spans(text), text
    assert known_spans("9" * 6000 + "@") == []


def test_damaged_repeat_is_found_and_lone_numbers_are_not():
    field = make_field({("+11", 3, -1): 50, ("10", 3, -1): 5, ("16", 2, -1): 50, ("1", 3, 3): 20})
    text = "Call +1 (068) 555-2748 today. " + "word " * 400 + "Or 068 555 2748, order 1234567890123456."
    start = text.rindex("068")
    assert added_spans(text, known_spans(text), field) == [Span(3, start, start + 12)]


def test_all_damaged_repeats_are_found():
    field = make_field({("+11", 3, -1): 50, ("10", 3, -1): 5, ("16", 2, -1): 50, ("1", 3, 3): 20})
    for repeats in (5, 20, 80):
        damaged = ("word " * 60 + "068 555 2748. ") * repeats
        for text in (f"Call +1 (068) 555-2748. {damaged}", f"{damaged} Call +1 (068) 555-2748."):
            found = added_spans(text, known_spans(text), field)
            assert [text[s.start:s.end] for s in found] == ["068 555 2748"] * repeats and {s.kind for s in found} == {3}


def test_very_long_unbroken_texts():
    field = make_field({("+11", 3, -1): 50, ("1", 3, 3): 20})
    rng = random.Random(2)
    chars = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    for long in ("a" * 1_000_000, "".join(rng.choices(chars, k=1_000_000)), "1a" * 500_000, "a.b" * 300_000 + "@", "@" * 1_000_000):
        text = f"Call +1 (068) 555-2748 {long}"
        began = time.time()
        added_spans(text, known_spans(text), field)
        assert time.time() - began < 120, long[:10]


def test_odd_rows_and_masking(spark):
    rows = [(1, "mail a.b@c.example or 10.0.0.1", "x"), (1, None, "x"), (None, "", "y"), (2, "nothing", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known string")
    field = train(docs)
    assert [(r.known, r.added) for r in find_personal_data(docs, field).collect()] == [
        (["email:5:18", "ip:22:30"], []), ([], []), ([], []), ([], [])]
    masked = mask_personal_data(docs, field)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.collect()] == ["mail [email] or [ip]", None, "", "nothing"]
    assert find_personal_data(docs.limit(0), train(docs.limit(0))).collect() == []


def test_every_document_counts_for_the_field(spark):
    """Each way to write a number stands in one document only; the numbers are made up for the test."""
    numbers = [f"+{'1.' * dots}{'2' * (digits - dots)}" for digits in range(9, 16) for dots in range(1, 5)]
    docs = spark.range(60_000).selectExpr("id doc_id", "'nothing' text").unionByName(
        spark.createDataFrame([(60_000 + i, f"call {n}") for i, n in enumerate(numbers)], "doc_id long, text string"))
    assert len(train(docs).shapes) == len(numbers)
