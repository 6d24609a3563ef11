"""A star schema load produces the same rows and keys when shuffle files are repeatedly lost."""

from starmill.session import changed_settings
from starmill.star import jobs
from tests.support import MANY_PARTITIONS_CONF, to_multiset, losing_shuffle_output


def test_salted_fact_is_deterministic_under_shuffle_file_loss(
    spark, sample_dir, hot_from
):
    hot_from(50)
    with changed_settings(spark, MANY_PARTITIONS_CONF), losing_shuffle_output(
        spark, jobs_apart=8
    ):
        actual = to_multiset(jobs.fact_sales(spark, sample_dir))
    assert actual == to_multiset(jobs.fact_sales(spark, sample_dir))
