"""The corpus pipeline from documents to token sequences."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

import corpus_pipeline
from tablecheck.llm import simhash
from tablecheck.llm.tokens import encoding, vocabulary_path


def test_sequences_hold_whole_distinct_documents_without_personal_data(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    toxic = {r["doc_id"] for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").collect()}
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        ids = np.frombuffer(r["ids"], "<u4")
        assert 0 < len(ids) <= 2048
        for p in r["pieces"]:
            pieces[p["id"]].append((p["start"], p["example_tokens"], ids[p["offset"] : p["offset"] + p["length"]]))
    assert len(pieces) > len(texts) / 4 and set(pieces) <= set(texts)
    assert len(set(pieces) & toxic) <= len(toxic) / 10
    marks = [simhash.fingerprint(texts[i], 4) for i in pieces]
    assert len(set(marks)) == len(marks)
    mails = {m for t in texts.values() for m in re.findall(r"[\w.+-]+@[\w-]+\.\w+", t)}
    for some in pieces.values():
        total, copies = some[0][1], sum(len(ids) for _, _, ids in some) / some[0][1]
        assert copies in (1, 2, 3)
        if copies == 1:
            ids = np.concatenate([ids for _, _, ids in sorted(some, key=lambda p: p[0])])
            text = encoding(vocabulary_path()).decode(ids[:-1].tolist())
            assert len(ids) == total and not any(m in text for m in mails)
