"""Shuffles are sized to the feed."""

from bookline.plans import catalog, workspace


def test_shuffles_grow_with_the_feed(spark, data_dir, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(workspace, "TASK_ROWS", 100)
    folder = f"{data_dir}/sf0.001"
    rows = session.read.parquet(f"{folder}/l3_events.parquet").count()
    catalog.l3_route_events(session, folder)
    assert session.conf.get("spark.sql.shuffle.partitions") == str(-(-rows // 100))
    workspace.fit_shuffles(session, 1)
    assert session.conf.get("spark.sql.shuffle.partitions") == str(-(-rows // 100))
