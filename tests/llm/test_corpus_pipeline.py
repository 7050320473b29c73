"""The whole corpus pipeline over a small table with odd rows."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tests.llm.test_corpus_operators import ROWS
from tripgrid.sources.tables import read_table


def test_documents_end_up_in_sequences(spark, medium, scratch):
    documents, labels = (read_table(spark, medium, name) for name in ("documents", "labels"))
    # Made up: odd texts under new ids, and every tenth document once more.
    odd = spark.createDataFrame([(None if r[0] is None else 10**6 + r[0], r[1]) for r in ROWS], "doc_id bigint, text string")
    again = documents.where("doc_id % 10 = 0").withColumn("doc_id", documents.doc_id + 2 * 10**6)
    documents.unionByName(again).unionByName(odd, allowMissingColumns=True).write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")

    rows = corpus_pipeline.run(spark, scratch).collect()
    texts = {r.doc_id: r.text for r in documents.unionByName(again).collect()}
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for own in places.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(own[-1]) <= 2048
    for doc_id, own in pieces.items():
        if doc_id is not None:  # several documents lack an id
            own.sort()
            assert own == [(i, sum(n for *_, n in own[:i]), own[i][2]) for i in range(len(own))]
    kept = [texts[i] for i in pieces if i in texts]
    assert len(kept) == len(set(kept)) and len(kept) > 200
    good = {r.doc_id for r in labels.where("quality = 1 and toxic = 0").collect()}
    bad = {r.doc_id for r in labels.where("toxic = 1").collect()}
    last = {t: i for i, t in sorted(texts.items())}
    alone = {i for i in last.values() if i < 10**6}
    assert len(alone & good & set(pieces)) > 0.5 * len(alone & good)
    assert len(bad & set(pieces)) < 0.2 * len(bad)
