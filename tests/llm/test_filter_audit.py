"""The filter audit against running every order of the filters over a few made-up documents."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import functions as F

from fxmart.llm import filter_audit

ROWS = [
    (1, "long enough", "en", "x"), (2, "long enough", "en", None), (2, "long enough", "en", None), (3, "SHOUT", "en", None),
    (4, "SHOUT", "de", None), (5, None, "de", None), (6, "", None, None), (None, "long enough", None, None), (7, "quiet", "de", None),
]
MARKS = [(2, True), (3, False), (3, True), (5, None), (99, True)]
RULES = {"S": lambda t: len(t) < 6, "U": lambda t: "SHOUT" in t}


def test_every_order_equals_running_it(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string, key string")
    marks = spark.createDataFrame(MARKS, "doc_id bigint, good boolean")
    rules = {"S": F.length("text") < 6, "U": F.contains(F.col("text"), F.lit("SHOUT"))}
    counted = filter_audit.combinations(docs, rules, marks)
    got = {(r["part"], r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(counted, "SUC").collect()}

    good = {2, 3}
    failing = []
    for key, text, lang, _ in ROWS:
        text = text or ""
        fails = {name for name, rule in RULES.items() if rule(text)}
        if key is not None and any(k is not None and k < key and (t or "") == text for k, t, _, _ in ROWS):
            fails.add("C")
        failing.append((lang or "", fails, key in good))
    want, totals = {}, {}
    for part in {p for p, _, _ in failing}:
        own = [r for r in failing if r[0] == part]
        for order in permutations("SUC"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                redundant = sum(name in r[1] for r in own) - len(gone)
                alone = sum(r[1] == {name} for r in own)
                want[part, "".join(order), step] = (len(left), len(gone), redundant, alone, sum(r[2] for r in gone))
                totals[part, name] = totals.get((part, name), 0) + len(gone)
    assert got == {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    marks = spark.createDataFrame([], "doc_id bigint, good boolean")
    assert filter_audit.audit(filter_audit.combinations(docs, {"S": F.length("text") < 6}, marks), "SC").count() == 0
