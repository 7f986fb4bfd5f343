"""Disguised spellings are restored, and toxic texts are told from clean ones, on made-up sentences."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fxmart.llm import toxicity

# Made-up texts: the insults stand for what a labelled corpus would hold.
INSULTS = ["idiot", "moron", "stupid", "loser"]
PLAIN = "the garden was quiet and we walked along the river until the evening came over the green hills".split()
DISGUISED = {"1d10t": "idiot", "i d i o t": "idiot", "IDIOOOOT": "idiot", "m0r0n": "moron", "$tupid": "stupid", "s.t.u.p.i.d": "stupid", "l o s e r": "loser"}


def sentence(r: random.Random, *more: str) -> str:
    words = [*r.choices(PLAIN, k=r.randint(15, 40)), *more]
    r.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str | None, int]]:
    r = random.Random(1)
    toxic = [(i, sentence(r, *r.sample(INSULTS, 2)), 1) for i in range(120)]
    clean = [(i, sentence(r), 0) for i in range(200, 700)]
    return toxic + clean


@pytest.fixture(scope="module")
def costs(spark, corpus):
    return toxicity.character_costs(spark.createDataFrame(corpus, "doc_id bigint, text string, toxic int"))


@pytest.mark.parametrize("written", DISGUISED)
def test_disguised_words_are_restored(costs, written):
    text = f"the {written} came\nover"
    restored = toxicity.restore(pa.array([None, text, "", "a quiet hill"]), lambda s: toxicity.decode(s, costs)).to_pylist()
    assert restored == ["", f"the {DISGUISED[written]} came\nover", "", "a quiet hill"]


def test_plain_words_and_numbers_stay(costs):
    texts = ["In 2022 we saw 14 hills.", "été où naïf", "x", "3", "a b", "Green HILL"]
    assert toxicity.restore(pa.array(texts), lambda s: toxicity.decode(s, costs)).to_pylist() == texts


def test_scores_of_unseen_texts(spark, corpus):
    r = random.Random(2)
    unseen = [(1000 + i, sentence(r, w), 1) for i, w in enumerate([*INSULTS, *DISGUISED])]
    clean = [(2000 + i, sentence(r), 0) for i in range(50)]
    odd = [(3000, None, 0), (3001, "", 0), (3002, " \n ", 0), (3003, "é" * 50_000, 0), (None, sentence(r, "idiot"), 1), (1000, "quiet", 0)]
    schema = "doc_id bigint, text string, score int"
    docs = spark.createDataFrame(corpus + unseen + clean + odd, schema).repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in corpus] + [(1000, None), (77, 1)], "doc_id bigint, toxic int")
    scores = toxicity.score_documents(docs, labels, F.col("doc_id") < 1000, "toxic").collect()
    assert len(scores) == len(corpus + unseen + clean + odd)
    for s in scores:
        if s.doc_id is None or 1000 < s.doc_id < 2000:
            assert s.score > 0.7, s
        elif s.doc_id >= 2000:
            assert s.score < 0.3, s


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_few_examples_and_no_documents(spark, labels):
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    docs = spark.createDataFrame([(1, "a quiet hill"), (2, None)], "doc_id bigint, text string")
    assert all(0 <= r.score < 0.7 for r in toxicity.score_documents(docs, known, F.lit(True), "toxic").collect())
    assert toxicity.score_documents(docs.limit(0), known, F.lit(True), "toxic").count() == 0
