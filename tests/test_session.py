"""Session helpers: checkpoint folder from the session, reliable cuts, UTC."""

from tidemark.session import ROCKSDB_PROVIDER, checkpoint_root, materialize, use_rocksdb_state, use_utc, work_dir


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root.rstrip("/") == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root)


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    cut = materialize(df)
    assert sorted(tuple(r) for r in cut.collect()) == sorted(tuple(r) for r in df.collect())
    assert "Aggregate" not in cut._jdf.queryExecution().optimizedPlan().toString()


def test_use_utc(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_use_rocksdb_state_returns_the_previous_provider(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    try:
        assert use_rocksdb_state(spark) == before
        assert spark.conf.get(key) == ROCKSDB_PROVIDER
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
