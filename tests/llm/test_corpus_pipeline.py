"""The stages together: columns stay, and each one's decisions take effect."""

import corpus_pipeline
from voltsurvey.llm.staging import read


def test_stages(spark, small_tables):
    docs = read(spark, small_tables, "documents")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, small_tables), "test-stage")
        assert docs.columns == columns, name
        assert 0.5 * count < docs.count() <= count
        count = docs.count()
    result = corpus_pipeline.run(spark, small_tables)
    assert result.count() == count and result.where("size(ids) > 0 and decoded = ''").count() == 0
