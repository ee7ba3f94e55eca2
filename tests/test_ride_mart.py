"""The mart from stored tables, and one date rebuilt alone."""

import datetime
from tripyard.operators.star import skew_safe_left_join


def test_a_join_with_hot_keys_builds_its_rows_once(spark):
    rides = spark.range(300).selectExpr("id", "if(id < 200, 'usr_1', concat('usr_', id)) as user_id")
    riders = spark.range(300).selectExpr("concat('usr_', id) as rider", "id as n")
    joined = skew_safe_left_join(rides, riders, "user_id", "rider", broadcast_rows=10)
    assert any("skewed-rows" in file for file in joined.inputFiles())
    assert {r.id: r.n for r in joined.collect()} == {i: 1 if i < 200 else i for i in range(300)}


def test_a_stored_table_is_not_saved_again_for_a_join_with_hot_keys(spark, scratch_dir):
    spark.range(300).selectExpr("id", "if(id < 200, 'usr_1', concat('usr_', id)) as user_id").write.parquet(f"{scratch_dir}/rides")
    riders = spark.range(300).selectExpr("concat('usr_', id) as rider", "id as n")
    rides = spark.read.parquet(f"{scratch_dir}/rides")
    joined = skew_safe_left_join(rides, riders, "user_id", "rider", broadcast_rows=10, stored=True)
    assert not any("skewed-rows" in file for file in joined.inputFiles())
    assert {r.id: r.n for r in joined.collect()} == {i: 1 if i < 200 else i for i in range(300)}
