"""The manifest's trees and proofs against ones built step by step in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripgrid.llm import merkle

# "path", "index" and "tree" are also names that the manifest uses itself.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, path string, index int, tree string"
LANGS = ["en"] * 600 + ["de"] * 256 + ["fr"] * 3 + [None] * 5 + ["", "x", "é"]
ROWS = [(i, None if i % 50 == 0 else f"text {i} é" * (i % 4), lang, None if i % 9 == 0 else "s", i, "p", 1, "t") for i, lang in enumerate(LANGS)]
ROWS += [(3, "again", "en", "s", 1, "p", 1, "t"), (None, "no id", "en", "s", 1, "p", 1, "t"), ROWS[7], ROWS[7]]


def _sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the siblings on its way up."""
    paths, leaves = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at, own in enumerate(leaves):
            sibling = nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
            for leaf in own:
                paths[leaf].append(sibling)
        nodes = [_sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        leaves = [sum(leaves[i : i + 2], []) for i in range(0, len(leaves), 2)]
    return nodes[0], paths


def _expected() -> Counter:
    by_lang = defaultdict(list)
    for row in ROWS:
        by_lang[row[2]].append((row[0] is not None, row[0] or 0, _leaf(row), row[0]))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([leaf for _, _, leaf, _ in sorted(by_lang[lang])]) for lang in langs]
    root, above = _tree([subroot for subroot, _ in trees])
    out = Counter()
    for lang, (subroot, paths), rest in zip(langs, trees, above, strict=True):
        for (_, _, leaf, doc_id), path in zip(sorted(by_lang[lang]), paths, strict=True):
            out[doc_id, leaf, subroot, root, _sha(*path, *rest), root] += 1
    return out


def _shown(proofs):
    hexes = [F.lower(F.hex(name)) for name in ("leaf", "subroot", "root")]
    return proofs.select("doc_id", *hexes, merkle.path_digest(), F.lower(F.hex("folded_root")), "verified")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


def test_proofs_lead_to_the_root(docs):
    rows = [tuple(r) for r in _shown(merkle.verify(merkle.prove(docs))).collect()]
    assert all(r[-1] for r in rows)
    assert Counter(r[:-1] for r in rows) == _expected()


def test_a_changed_document_is_found(docs):
    received = F.when(F.col("doc_id") == 11, None).when(F.col("doc_id") == 12, merkle.leaf_digest(["text"])).otherwise(merkle.leaf_digest())
    proofs = merkle.prove(docs.withColumn("received", received), carry=["received"])
    assert {r.doc_id for r in merkle.verify(proofs, "received").where("not verified").collect()} == {11, 12}


def test_jumps_join_without_a_broadcast(docs, monkeypatch):
    monkeypatch.setattr(merkle, "_BROADCAST", 0)
    assert Counter(tuple(r)[:-1] for r in _shown(merkle.verify(merkle.prove(docs))).collect()) == _expected()


def test_an_empty_table_and_a_single_document(docs):
    assert merkle.prove(docs.limit(0)).count() == 0
    (only,) = merkle.verify(merkle.prove(docs.where("doc_id = 20"))).collect()
    assert only.leaf == only.subroot == only.root and only.path == [] and only.verified
