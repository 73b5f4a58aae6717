"""Checkpoint folder and lineage cuts."""

import contextlib
import io

from adsight.session import RECOMMENDED_CONF, checkpoint_root, cut_lineage, scratch_path


def test_checkpoint_root_follows_the_session(spark):
    root = checkpoint_root(spark)
    assert root and root == spark.sparkContext.getCheckpointDir()
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count()
    cut = cut_lineage(df)
    assert sorted(tuple(r) for r in cut.collect()) == sorted(tuple(r) for r in df.collect())
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cut.explain()
    assert "Exchange" not in out.getvalue()


def test_recommended_conf_enables_skew_handling():
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
