"""History layout: split by level, patient-clustered files, newest first; lookups prune files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from vitalwatch.operators.envelopes import parse_metric_envelopes
from vitalwatch.streaming.monitor import read_alerts, read_history


def test_backfill_rerun_leaves_one_copy(spark, sf001):
    from vitalwatch.plans.monitoring import regrade_history

    store = tempfile.mkdtemp(prefix="vitalwatch-backfill-")
    regrade_history(spark, sf001, store)
    first = read_history(spark, store).count(), read_alerts(spark, store).count()
    regrade_history(spark, sf001, store)
    history = read_history(spark, store)
    alerts = read_alerts(spark, store)
    assert (history.count(), alerts.count()) == first
    assert history.select("publish_id").distinct().count() == history.count()
    assert alerts.count() == history.filter(F.col("alertLevel").isin("warning", "critical")).count()
