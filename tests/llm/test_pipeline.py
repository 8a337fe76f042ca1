"""The corpus pipeline: what each stage drops, keeps and returns."""

from __future__ import annotations

import random

import corpus_pipeline
from clickpulse.llm.passage_dedup import deduplicated_documents, without_words
from tests.llm.corpus import passages, table


def test_shortened_texts_keep_their_white_space():
    assert without_words("a  b\nc d\n\ne ", [{"low": 1, "high": 2}], 2) == "a  d\n\ne "
    assert without_words(" é b", [{"low": 0, "high": 1}], 2) == " "


def test_documents_keep_their_columns_and_rows(spark):
    docs = table(spark, passages(31))
    short = deduplicated_documents(docs)
    assert short.columns == docs.columns and short.count() == docs.count()


def test_copies_with_some_text_added_are_near_copies(spark):
    origin = [f"w{k}" for k in range(400)]
    longer = {share: origin + [f"new{share}-{k}" for k in range(4 * share)] for share in (15, 40)}
    docs = table(spark, [(1, " ".join(origin)), (2, " ".join(longer[15])), (3, " ".join(longer[40]))])
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()} == {1, 3}


def test_stages_run_on_small_and_empty_tables(spark, tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    rows = [(i, " ".join(rng.choice(words) for _ in range(120))) for i in range(60)]
    rows += [(100, rows[3][1]), (101, rows[4][1] + " more"), (102, "short"), (103, None), (104, "12 34"), (105, rows[5][1] + "\n" + rows[6][1])]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(60), 105}
    docs = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
