"""Fixed vocabulary of the monitoring system: metrics, topics, collections and grading bounds.

These values define the wire format and the alert rules; every job reads them from here.
"""

from __future__ import annotations

from dataclasses import dataclass

# The five vital-sign metrics, their units, device-id prefixes and metric topics.
METRICS = ("HeartRate", "Temperature", "OxygenLevel", "BloodPressure", "RespiratoryRate")
UNITS = {
    "HeartRate": "bpm",
    "Temperature": "°C",
    "OxygenLevel": "SpO2 %",
    "BloodPressure": "mmHg",
    "RespiratoryRate": "breaths/min",
}
DEVICE_PREFIXES = {
    "HeartRate": "HE",
    "Temperature": "TE",
    "OxygenLevel": "OX",
    "BloodPressure": "BL",
    "RespiratoryRate": "RE",
}
METRIC_TOPICS = {
    "HeartRate": "patient.heartrate",
    "Temperature": "patient.temperature",
    "OxygenLevel": "patient.oxygen",
    "BloodPressure": "patient.bloodpressure",
    "RespiratoryRate": "patient.respiratoryrate",
}

# Alert topics, one per severity.
CRITICAL_TOPIC = "patient.alerts.critical"
WARNING_TOPIC = "patient.alerts.warning"
ALERT_TOPICS = (CRITICAL_TOPIC, WARNING_TOPIC)

# Severity levels.
NORMAL, WARNING, CRITICAL = "normal", "warning", "critical"
LEVELS = (NORMAL, WARNING, CRITICAL)
ALERT_LEVELS = (WARNING, CRITICAL)

# Archive routing: (topic substring, collection), tried in this order; the first match wins.
ARCHIVE_ROUTES = (
    ("heartrate", "heartrate"),
    ("temperature", "temperature"),
    ("oxygen", "oxygen"),
    ("bloodpressure", "bloodpressure"),
    ("respiratoryrate", "respiratoryrate"),
    ("critical", "alerts_critical"),
    ("warning", "alerts_warning"),
)

# Replay canaries: after every CANARY_EVERY-th line a critical heart-rate copy is sent.
CANARY_EVERY = 500
CANARY_METRIC = "HeartRate"
CANARY_VALUE = 200.0
CANARY_LEVEL = CRITICAL

# Registry domains.
GENDERS = ("M", "F")
WARDS = ("Cardiology", "ICU", "General", "Pediatrics", "Neurology")
MEDICAL_HISTORY_ITEMS = ("hypertension", "diabetes", "asthma", "none")


@dataclass(frozen=True)
class GradingRule:
    """Alert bounds of one metric. Every comparison is strict; ``None`` means no such bound."""

    metric: str
    critical_below: float | None = None
    critical_above: float | None = None
    warning_below: float | None = None
    warning_above: float | None = None

    def bounds(self) -> tuple[float, ...]:
        """All distinct bounds of the rule, ascending."""
        values = {
            b
            for b in (self.critical_below, self.critical_above, self.warning_below, self.warning_above)
            if b is not None
        }
        return tuple(sorted(values))


# The monitor's grading thresholds per metric.
GRADING_RULES = (
    GradingRule("HeartRate", critical_below=40, critical_above=150, warning_below=50, warning_above=120),
    GradingRule("Temperature", critical_below=35, critical_above=39.5, warning_above=38),
    GradingRule("OxygenLevel", critical_below=90, warning_below=93),
    GradingRule("BloodPressure", critical_below=70, critical_above=180, warning_above=130),
    GradingRule("RespiratoryRate", critical_below=8, critical_above=30, warning_below=10, warning_above=24),
)
