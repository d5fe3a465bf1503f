"""Personal data against a plain search, and terms that disclose it. All
addresses, numbers and names are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rnaspark.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_search(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                    "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}[kind]()
            if good:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_equals_plain_search(spark, odd_docs):
    rng = random.Random(8)
    bits = ["a.b", "@", "ex-a", ".", "com", " ", "_", "12", "255", "256", "0007", "4111111111111111", "4111 1111-1111 1111", "+", "+1 (555) ",
            "555-0100", "-", "é", "𝒳", "\n", "%", "1.2.3.4", "(", ")", "79927398713000", "x@y.zz"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 40))) for _ in range(1500)]
    texts += [None, "", "a@b" + ".c" * 20_000, "1" * 50_000, "1-" * 30_000, "a" * 50_000, "+1" + " " * 50_000, "x@y.zz " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    got = docs.withColumn("text", F.coalesce("text", F.lit("")))
    got = personal_data.with_hits(got).select("text", F.sort_array(personal_data.entity_spans()).alias("spans")).collect()
    assert len(got) == docs.count()
    for row in got:
        assert [tuple(s) for s in row.spans] == plain_search(row.text), row.text[:200]


def test_terms_that_disclose(spark, odd_docs, no_docs):
    rng = random.Random(2)
    words = ["river", "stone", "letter", "window", "garden", "winter", "paper", "silver", "market", "bridge"]
    some = lambda n=12: " ".join(rng.choices(words, k=n))
    mail = "k.orlov@example.org"
    docs = [f"{some()} Orlovski wrote from {mail} {some()}" for _ in range(8)]
    docs += [f"{some()} {some()}" for _ in range(300)] + [f"{some()} orlovski {some()}", None]
    # Copies of one text don't make its words telling.
    docs += ["zebra crossing call +1 555 010 0199 now please"] * 50
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = personal_data.find_personal_data(table).withColumn("clean", personal_data.sanitised(F.col("text"), F.col("spans")))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(docs) and [s.kind for s in rows[308].spans] == ["general"] and rows[309].spans == []
    for i in range(8):
        kinds = [(s.kind, rows[i].text[s.start:s.end]) for s in rows[i].spans]
        assert kinds == [("general", "Orlovski"), ("removed", "wrote"), ("removed", "from"), ("email", mail)]
        assert rows[i].clean == docs[i].replace("Orlovski", "[general]").replace("wrote", "").replace("from", "").replace(mail, "[email]")
    assert all(rows[i].spans == [] for i in range(8, 308)) and [s.kind for s in rows[320].spans] == ["phone"]
    assert personal_data.find_personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data.find_personal_data(no_docs).count() == 0
