"""Personal data in made-up texts, against plain regular expressions."""

import random
import re

from pyspark.sql import functions as F

from frostline.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text, kind):
    for match in re.finditer(PLAIN[kind], text):
        digits = re.sub("[^0-9]", "", match[0])
        valid = {
            "email": True,
            "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits),
            "phone": 8 <= len(digits) <= 15,
        }
        if valid[kind]:
            yield match.span()


def test_formats_match_plain_expressions_on_random_texts(spark):
    rng = random.Random(3)
    parts = ["a@b.co", "x", "@", ".", "..", " ", "-", "+", "1", "25", "256", "10.0.0.1", "4111 1111 1111 1111", "+49 (30) 1234-567", "é😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(1500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = rows.select("id", *(personal_data.find_formats(F.col("text"), k).alias(k) for k in PLAIN)).collect()
    for row in found:
        for kind in PLAIN:
            assert [(s.start, s.end) for s in row[kind]] == list(plain_spans(texts[row.id], kind)), (texts[row.id], kind)


def test_a_text_with_very_many_addresses_ends(spark):
    text = " ".join(f"user{k}@mail{k % 7}.example.com" for k in range(30_000))
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row.email) == 30_000 and row.other == []
    assert text[row.email[-1].start : row.email[-1].end] == "user29999@mail4.example.com"


def test_credentials_are_reported_and_plain_prose_is_not(spark):
    rng = random.Random(5)
    secrets = ["".join(rng.choice("abcdef0123456789") for _ in range(32)) for _ in range(120)]
    texts = [f"The door code was lost in 2021. api_key = {s} and so on." for s in secrets]
    texts += [f"In {1900 + k} the lake froze for {k + 100} days, as room A{k}-{k + 10} shows." for k in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.other] for r in personal_data.find_personal_data(docs).collect()}
    assert sum(secret in found[k] for k, secret in enumerate(secrets)) >= 110
    assert sum(bool(found[k]) for k in range(120, 240)) <= 5


def test_all_proposed_spans_are_learned_from_and_calibrate(spark, monkeypatch):
    learned = []

    class Counting(personal_data.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Counting)
    # made-up secrets and room numbers
    texts = [f"token={k * 7919:032x} was set" if k % 2 else f"see room A{k}-{k + 10} upstairs" for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    proposed = docs.select(F.sum(F.size(personal_data.proposals(F.col("text"))))).first()[0]
    personal_data.find_personal_data(docs).collect()
    *halves, everything = learned
    assert everything == sum(halves) == proposed
