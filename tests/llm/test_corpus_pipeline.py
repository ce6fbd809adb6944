"""Each stage by itself, and all of them, over rows made up for the tests."""

import pytest

import corpus_pipeline
from tests.llm.rows import DOCUMENTS, documents, odd_rows

ENGLISH = "the cat sat on the mat and the dog ran home with what was left of their dinner"
FRENCH = "le chat est sur la table et le chien rentre avec ce qui reste du repas de midi"


def corpus(spark):
    menu = "Home | News | About"
    rows = [(100 + i, f"{menu}\n{' '.join(f'{w}{i}' if k % 4 == 0 else w for k, w in enumerate(text.split()))}", f"s{i % 3}", lang)
            for i in range(60) for text, lang in [(ENGLISH, "en") if i % 2 else (FRENCH, "fr")]]
    return documents(spark, odd_rows() + rows + [(900, rows[0][1], "s0", "fr")])


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_rows_and_empty_tables(spark, name, stage):
    assert stage(spark, documents(spark, []), "").collect() == []
    docs = corpus(spark)
    got = stage(spark, docs, "")
    if name != "encode":
        assert got.columns == docs.columns and got.schema.simpleString() == docs.schema.simpleString()
    ids = {r.doc_id for r in got.collect()}
    assert ids <= {r.doc_id for r in docs.collect()} and len(ids) >= 20


def test_all_stages(spark, tmp_path):
    corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(got) >= 40 and all(r.n_pieces and "Home | News" not in r.decoded for r in got)
    assert not {100, 900} <= {r.doc_id for r in got}  # copies of each other
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []
