"""The shared folder for checkpoints, stream progress and outputs."""

from linetally.session import CHECKPOINT_CONF, materialize, new_location, shared_dir


def test_shared_dir_is_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get(CHECKPOINT_CONF)
    assert shared_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_new_locations_are_fresh_and_under_the_shared_folder(spark):
    a, b = new_location(spark, "kind"), new_location(spark, "kind")
    assert a != b
    assert a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))


def test_materialize_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = materialize(df)
    assert cut.count() == 100
    assert "Range" not in cut._jdf.queryExecution().optimizedPlan().toString()
