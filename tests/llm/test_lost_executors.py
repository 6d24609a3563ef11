"""Test that jobs with shuffles return the same rows despite repeated loss of shuffle files."""

import pytest

import corpus_pipeline
from starmill.llm import jobs
from starmill.session import changed_settings
from tests.support import MANY_PARTITIONS_CONF, to_multiset, losing_shuffle_output

SHUFFLE_JOBS = [
    jobs.archived_pages,
    jobs.likelihoods,
    jobs.nearest_embeddings,
    jobs.main_texts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", SHUFFLE_JOBS)
def test_shuffle_file_loss_does_not_change_results(spark, sample_dir, job):
    with changed_settings(spark, MANY_PARTITIONS_CONF), losing_shuffle_output(spark):
        actual = to_multiset(job(spark, sample_dir))
    assert actual == to_multiset(job(spark, sample_dir))
