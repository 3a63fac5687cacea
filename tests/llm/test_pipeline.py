"""The stages of the corpus pipeline on odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture()
def folder(spark, scratch):
    """A folder whose labels call half of the documents good."""
    labels = documents(spark).where("doc_id is not null").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).distinct()
    labels.write.parquet(f"{scratch}/labels.parquet")
    return scratch


@pytest.mark.parametrize("name", ["quality classifier", "line dedup", "substring dedup"])
def test_stages_return_the_columns_of_documents(spark, folder, name):
    # ``n_words`` and ``n_lines`` clash with what operators add.
    docs = documents(spark).withColumns({"n_lines": F.lit("kept"), "n_chars": F.char_length("text")})
    found = STAGES[name](spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert {r.n_lines for r in rows} == {"kept"} and all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    if name != "quality classifier":
        assert sorted(map(str, (r.doc_id for r in rows))) == sorted(str(r.doc_id) for r in docs.collect())
        assert sorted(str(r.n_words) for r in rows) == sorted(str(r.n_words) for r in docs.collect())
    assert STAGES[name](spark, docs.where("false"), folder).count() == 0


def test_all_stages_run_on_odd_rows(spark, folder):
    documents(spark).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns) and packed.count() > 0
