"""The corpus pipeline, stage by stage, on a small corpus made up here."""

from __future__ import annotations

import pytest

import corpus_pipeline
from retainly.llm.common import corpus_table

GOOD = ("The river was quiet in the morning, and the old ferry lay at its place under the willows. "
        "Nobody had crossed for days, so the ferryman mended his nets number {} and waited.")


@pytest.fixture(scope="module")
def corpus(spark, sf_mid, tmp_path_factory):
    """Documents made up for the test, with the labelled sample documents to learn from."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    known = corpus_table(spark, sf_mid, "documents")
    rows = [(-1, None, "en", "x", None), (-2, "", None, "x", 0), (-3, "12 34 !?", "en", "x", 8),
            (-4, GOOD.format(1), "en", None, 1), (-5, GOOD.format(1), "en", "y", 1),
            (-5, GOOD.format(1), "en", "y", 1)]
    known.unionByName(spark.createDataFrame(rows, known.schema)).write.parquet(f"{folder}/documents.parquet")
    corpus_table(spark, sf_mid, "labels").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_on_odd_rows(spark, corpus):
    docs = corpus_table(spark, corpus, "documents").withColumnRenamed("n_chars", "found")
    toxic = {r.doc_id for r in corpus_table(spark, corpus, "labels").where("toxic = 1").collect()}
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, corpus)
    assert clean.columns == docs.columns
    left = [r.doc_id for r in clean.collect()]
    assert len(toxic & set(left)) < 0.2 * len(toxic) and {-1, -2, -3, -4, -5} <= set(left)
    named = stages["language"](spark, clean, corpus)
    kept = [r.doc_id for r in named.collect()]
    assert len(kept) > 0.95 * len(left) - 3 and not {-1, -2, -3} & set(kept) and kept.count(-5) == 2
    single = [r.doc_id for r in stages["near duplicates"](spark, named, corpus).collect()]
    assert single.count(-5) == 1 and -4 not in single and set(single) < set(kept)


def test_whole_pipeline(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).toPandas()
    assert -5 in set(pieces.doc_id) and not {-1, -2, -3, -4} & set(pieces.doc_id)
    per_doc = pieces.groupby("doc_id")
    assert (per_doc["length"].sum() == per_doc["doc_tokens"].first()).all()
    assert (pieces.groupby("sequence_id")["length"].sum() <= 4096).all()
