"""The scheduled incremental load: repeated runs append once, then find nothing."""

import tempfile

from hourglass.cli import open_fact, run_incremental


def test_repeated_runs_append_once(spark, small):
    root = tempfile.mkdtemp(prefix="cli-") + "/fact"
    run_incremental(spark, small, root, every=0, runs=2)
    table = open_fact(spark, root)
    actions = [c["action"] for c in table.commits()]
    assert actions == ["adopt", "append"]
    # A later start resumes from the stored cursor and appends nothing new.
    run_incremental(spark, small, root, every=0, runs=1)
    assert [c["action"] for c in open_fact(spark, root).commits()] == ["adopt", "append"]


def test_feed_runs_send_each_event_once(spark, small):
    from pyspark.sql import functions as F

    from hourglass.cli import run_feed
    from hourglass.sources.tables import Tables

    work = tempfile.mkdtemp(prefix="feed-cli-")
    run_feed(spark, small, work + "/topic", work + "/cursor", every=0, runs=2)
    sent = spark.read.text(work + "/topic").count()
    t = Tables.of(spark, small)
    assert sent == t.tracking().where(F.col("custom_track").isNotNull() & F.col("created_at").isNotNull()).select("create_time").distinct().count()


def test_log_in_another_format(spark, small, tmp_path):
    from hourglass.sources.tables import Tables

    log = Tables.of(spark, small).tracking()
    log.write.json(f"{tmp_path}/log", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    run_incremental(spark, small, f"{tmp_path}/fact", every=0, runs=1)
    run_incremental(spark, small, f"{tmp_path}/other", every=0, runs=1, source={"format": "json", "path": f"{tmp_path}/log"})
    one, other = (open_fact(spark, f"{tmp_path}/{name}").read() for name in ("fact", "other"))
    assert one.count() > 0 and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
