"""The stages of the corpus pipeline, each judged on its own input."""

import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def _squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_stages_keep_what_they_should(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, inputs = docs.columns, [docs.collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).persist()
        assert docs.columns == columns, name
        inputs.append(docs.collect())
    given, good, distinct, unlike, mixed = inputs

    bad = {r.doc_id for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect() if r.quality == 0}
    gone = {r.doc_id for r in given} - {r.doc_id for r in good}
    assert set(good) <= set(given) and len(gone & bad) >= 0.8 * len(bad & {r.doc_id for r in given})

    assert {_squeezed(r.text) for r in distinct} == {_squeezed(r.text) for r in good}
    assert len({_squeezed(r.text) for r in distinct}) == len(distinct)

    sets = {r.doc_id: _shingles(r.text) for r in distinct}
    kept = {r.doc_id for r in unlike}
    linked = {
        (a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0
    }
    assert not any(a in kept and b in kept for a, b in linked)
    assert {r.doc_id for r in distinct} - kept <= {b for _, b in linked}

    assert set(mixed) <= set(unlike) and max(Counter(r.doc_id for r in mixed).values()) <= 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select(F.count_distinct("doc_id")).first()[0] == len({r.doc_id for r in mixed})
