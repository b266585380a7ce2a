"""The stages together on the smallest tables."""

import os

import corpus_pipeline
from questlake.llm import jobs


def test_stages_keep_columns_and_drop_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "token_ids"]
    assert 0.3 * docs.count() < out.count() < docs.count()
    assert out.where("size(token_ids) = 0 AND length(text) > 0").count() == 0


def test_jobs_return_a_row_for_every_input_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs, pages = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")).count() for t in ("documents", "pages"))
    for job in (jobs.token_file_contents, jobs.benchmark_contamination, jobs.token_round_trip, jobs.document_languages, jobs.balanced_shards,
                jobs.simhash_groups, jobs.repeated_passage_digests, jobs.toxic_documents):
        assert job(spark, folder).count() == docs, job.__name__
    assert jobs.archived_pages(spark, folder).count() == pages
    assert jobs.nearest_vectors(spark, folder).count() > 0
