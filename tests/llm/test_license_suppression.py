"""Priority and suppression of license rules against a plain version."""

from __future__ import annotations

import random
import re

from demografia.llm import licenses
from demografia.llm.licenses import Rule

RULES = [
    Rule("long", "b", "a b c(?: d)?", 0.9),
    Rule("pair", "b", "b c", 0.8),
    Rule("same", "b", "b (?:c|d)", 0.7),
    Rule("cross", "c", "c d a", 0.6),
    Rule("one", "d", "d", 0.5, base=True),
    Rule("never", "zz", "a", 1.0),
]


def detections(words):
    """Every rule's matches from left to right, then those within no other."""
    text = f" {' '.join(words)} "
    places = []
    for rank, rule in enumerate(RULES):
        if rule.keyword not in words:
            continue
        for match in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", text):
            first = text[: match.start()].count(" ") - 1
            places.append((first, first + match[0].count(" "), rank))
    outer = [
        p for p in places
        if not any(
            q != p and q[0] <= p[0] and q[1] >= p[1] and (q[:2] != p[:2] or q[2] < p[2]) for q in places
        )
    ]
    base = [p for p in places if RULES[p[2]].base]
    labels = {RULES[p[2]].label for p in outer + base}
    return len(base), ",".join(sorted(labels)), max((RULES[p[2]].weight for p in outer), default=0.0)


def test_suppression_equals_a_plain_version(spark, monkeypatch):
    rng = random.Random(7)
    texts = [[rng.choice("abcde") for _ in range(rng.randrange(25))] for _ in range(600)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for block in (256, 2):
        monkeypatch.setattr(licenses, "BLOCK", block)
        found = {r.doc_id: (r.n_base, r.labels, r.score) for r in licenses.scan_licenses(docs, RULES).collect()}
        assert found == {i: detections(t) for i, t in enumerate(texts)}


def test_a_text_full_of_notices(spark):
    text = "All rights reserved. " * 20_000
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_base, row.first_word, row.last_word, row.labels) == (20_000, 0, 59_997, "reserved")
