"""End to end: replay the readings file, monitor it, archive every topic; alert texts exact."""

from __future__ import annotations

import json
import math
import os

import numpy as np

from vitalwatch.plans import streams


def _shortest(v: float) -> str:
    if math.isnan(v):
        return "NaN"
    text = np.format_float_positional(np.float32(v), unique=True, trim="0")
    return text + "0" if text.endswith(".") else text


def test_alert_messages_are_exact_compact_json(spark, data_root):
    tables = os.path.join(data_root, "odd")
    sent = streams.monitor_alert_publish_stream(spark, tables).collect()
    from vitalwatch.plans.common import graded_readings

    alerts = {r.publish_id: r for r in graded_readings(spark, tables).collect() if r.alertLevel != "normal"}
    assert len(sent) == len(alerts)
    for s in sent:
        a = alerts[s.publish_id]
        parts = []
        for key in ("patientId", "deviceId", "metric", "value", "unit", "alertLevel", "timestamp"):
            v = getattr(a, key)
            if v is None:
                continue
            text = _shortest(v) if key == "value" else json.dumps(v, ensure_ascii=False)
            parts.append(f'"{key}":{text}')
        assert s.message == "{" + ",".join(parts) + "}"
