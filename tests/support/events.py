"""Collect task input metrics from the Spark event log."""

import json
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def rows_read(spark, folder):
    """Yield a list that is filled on exit with the input row count of each task run in the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    counts = []
    Path(folder).mkdir()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_uri = jvm.java.net.URI(Path(folder).as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(120_000)
    context.addSparkListener(listener)
    try:
        yield counts
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, Path(folder, "events").read_bytes().splitlines()):
        if "Task Metrics" in event:
            counts.append(event["Task Metrics"]["Input Metrics"]["Records Read"])
