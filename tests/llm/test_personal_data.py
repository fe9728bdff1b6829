from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from pedalflow.llm import personal_data
from tests.llm.helpers import ODD_TEXTS, documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def by_hand(text: str | None) -> list[tuple]:
    spans = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(map(int, m[0].split("."))) > 255:
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            spans.append((m.start(), rank, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def test_patterns_with_checksums_match_a_plain_search(spark):
    # Made-up addresses and numbers, put together at random.
    rng = random.Random(4)
    parts = ["a.b@c.de", "_x@y.z", "@", ".", "..", "255", "256", "007", "1.2.3.4", "+1 (212) 555-0100", "4111 1111 1111 1111", "4111111111111111"]
    parts += ["41111111111111", "-", " ", "  ", "+", "é", "😀", "\n", "w", "99", "(", ")", "%", "12345678901234567890", "+49-30-1234567"]
    texts = [*ODD_TEXTS, *("".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(400)), "1.2.3.4 " * 700 + "é a@b.c"]
    rows = personal_data.find_spans(documents(spark, texts)).select("doc_id", "personal_data").collect()
    assert len(rows) == len(texts)
    for row in rows:
        got = [(s.start, s.end, s.kind) for s in row.personal_data if s.kind in PLAIN]
        assert got == by_hand(texts[row.doc_id]), texts[row.doc_id]


def test_checksums_and_words_nearby_decide(spark):
    # Made-up account and phone numbers.
    texts = [
        "IBAN GB82 WEST 1234 5698 7654 32 BANK",
        "IBAN GB83 WEST 1234 5698 7654 32 BANK",
        "my phone: 030 1234 5678",
        "version 030 1234 5678",
    ]
    rows = personal_data.find_spans(documents(spark, texts)).orderBy("doc_id").select("text", F.explode("personal_data").alias("s")).collect()
    assert [(r.text[r.s.start : r.s.end], r.s.kind) for r in rows] == [("GB82 WEST 1234 5698 7654 32", "iban"), ("030 1234 5678", "local_phone")]
    assert personal_data.find_spans(documents(spark, texts).limit(0)).count() == 0


def test_a_match_scores_higher_after_a_fitting_word(spark):
    rows = personal_data.find_spans(documents(spark, ["server 10.0.0.1", "number 10.0.0.1"])).orderBy("doc_id").collect()
    assert rows[0].personal_data[0].score > rows[1].personal_data[0].score
