from types import SimpleNamespace

import pytest

from tallylog.scratch import materialize, release, scratch_path, scratch_scope


def make_stub_session(master, checkpoint_dir=None):
    """Return a SparkSession stub with the given master URL and checkpoint directory."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = make_stub_session("yarn", str(tmp_path))
    session._jvm, session._jsc = spark._jvm, spark._jsc
    first = scratch_path(session, "rows")
    second = scratch_path(session, "rows")
    assert first != second and first.startswith(f"{tmp_path}/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(make_stub_session(master), "rows")


def test_only_materialized_dataframes_are_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    materialized_df = materialize(external_df)
    with scratch_scope():
        scoped_df = materialize(materialized_df)
        assert scoped_df.count() == 3
    release(external_df)

    assert external_df.count() == materialized_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scoped_df.collect()
