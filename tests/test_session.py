"""Work folder, run paths and table writes."""

import pytest

from stockwave.session import RECOMMENDED_CONF, apply_recommended_conf, new_run_path, save_table, work_dir


def test_work_dir_comes_from_the_session(spark):
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_run_paths_are_fresh(spark):
    a, b = new_run_path(spark, "x"), new_run_path(spark, "x")
    assert a != b and a.startswith(work_dir(spark))


def test_save_table_round_trips_and_refuses_existing_path(spark):
    df = spark.range(5).withColumnRenamed("id", "n")
    path = new_run_path(spark, "saved")
    back = save_table(df, "saved", path)
    assert sorted(r.n for r in back.collect()) == list(range(5))
    with pytest.raises(Exception):
        save_table(df, "saved", path)


def test_recommended_settings_apply(spark):
    apply_recommended_conf(spark)
    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value
