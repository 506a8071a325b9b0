"""The Merkle manifest against a plain recursive construction."""

import hashlib
import random
from itertools import groupby

import pytest

from duetto.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, idx string, leaf string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _climb(nodes, fanout):
    """The root over nodes, and for each node the siblings on its way up as (left, right) pairs."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for i, place in enumerate(at):
            run, slot = runs[place // fanout], place % fanout
            proofs[i].append((run[:slot], run[slot + 1 :]))
        nodes, at = [_h(*run) for run in runs], [place // fanout for place in at]
    return nodes[0], proofs


def _expected(rows, fanout):
    """[(row, leaf, subroot, root, [(left, right), ...])] of every row."""
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, _leaf(r)))
    trees = [list(own) for _, own in groupby(rows, key=lambda r: r[2])]
    grown = [_climb([_leaf(r) for r in own], fanout) for own in trees]
    root, tops = _climb([subroot for subroot, _ in grown], fanout)
    return [
        (row, _leaf(row), subroot, root, proof + top)
        for own, (subroot, proofs), top in zip(trees, grown, tops, strict=True)
        for row, proof in zip(own, proofs, strict=True)
    ]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in many languages, with nulls, repeated rows and repeated ids."""
    rng = random.Random(7)
    langs = [None, "", "de", "en", "é", "zz", *(f"x{i}" for i in range(9))]
    rows = []
    for i in range(700):
        lang = "en" if i % 3 == 0 else rng.choice(langs)
        text = rng.choice([None, "", "Ab", f"Text {i} é", "x" * 3000])
        rows.append((i, rng.choice([None, "web"]), lang, rng.choice([None, i]), text, "i", "l"))
    return [*rows, rows[5], rows[5], (None, None, None, None, None, None, None), (9, "web", "en", 1, "same id", "i", "l")]


@pytest.mark.parametrize("fanout", [2, 8])
def test_manifest_and_proofs(spark, rows, fanout):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = merkle.check_documents(merkle.build_manifest(docs, fanout), docs).collect()
    want = [
        (row[0], leaf, subroot, root, _h(*(d for left, right in proof for d in left + right)), root, True)
        for row, leaf, subroot, root, proof in _expected(rows, fanout)
    ]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_changed_and_missing_documents_lead_to_other_roots(spark, rows):
    unique = [r for i, r in enumerate(rows[:700]) if i != 9]
    found = [(*r[:4], "changed", *r[5:]) if r[0] % 5 == 0 else r for r in unique if r[0] % 7]
    manifest = merkle.build_manifest(spark.createDataFrame(unique, SCHEMA))
    got = {r.doc_id: r for r in merkle.check_documents(manifest, spark.createDataFrame(found, SCHEMA)).collect()}
    now = {r[0]: r for r in found}
    for row, _, _, root, proof in _expected(unique, 8):
        at = _leaf(now[row[0]]) if row[0] in now else None
        for left, right in proof if at else ():
            at = _h(*left, at, *right)
        assert (got[row[0]].folded_root, got[row[0]].verified) == (at, at == root)
    assert {r.verified for r in got.values()} == {True, False}


def test_one_document_and_none(spark):
    one = spark.createDataFrame([(1, "s", "en", 2, "ab", "", "")], SCHEMA)
    leaf = _leaf((1, "s", "en", 2, "ab"))
    (row,) = merkle.check_documents(merkle.build_manifest(one), one).collect()
    assert tuple(row) == (1, leaf, leaf, leaf, _h(), leaf, True)
    assert merkle.check_documents(merkle.build_manifest(one.limit(0)), one).collect() == []
