from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from haulhouse.session import create_child_session
from haulhouse.sources.scratch import create_scratch_folder


def test_child_session_inherits_config_without_modifying_parent(spark):
    parent = create_child_session(
        spark, {"spark.sql.shuffle.partitions": "3", "fs.example.option": "kept"}
    )
    child = create_child_session(parent, {"spark.sql.session.timeZone": "UTC"})
    assert [
        child.conf.get(key)
        for key in ("spark.sql.shuffle.partitions", "fs.example.option")
    ] == ["3", "kept"]
    assert parent.conf.get("spark.sql.session.timeZone") != "UTC"


def test_application_config_set_on_running_session_does_not_break_child_sessions(spark):
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    assert create_child_session(spark, {}).range(1).count() == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )
