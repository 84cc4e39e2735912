from pyspark.sql import functions as F

from claimlake.operators import rules
from claimlake.sources import feed, generator


def test_generated_claims_all_valid_and_partition_independent(spark):
    a = generator.generate_claims(spark, 500, seed=7, partitions=1)
    b = generator.generate_claims(spark, 500, seed=7, partitions=6)
    assert sorted(a.collect()) == sorted(b.collect())
    lines = generator.as_landed_lines(b)
    checked = rules.with_validation(feed.raw_records(lines))
    assert checked.filter(~F.col("valid")).count() == 0
    assert checked.select("claim_id").distinct().count() == 500


def test_claim_ids_do_not_depend_on_seed(spark):
    a = generator.generate_claims(spark, 50, seed=1).select("claim_id").collect()
    b = generator.generate_claims(spark, 50, seed=2).select("claim_id").collect()
    assert a == b
    assert a[0].claim_id.startswith("clm_") and len(a[0].claim_id) == 16
