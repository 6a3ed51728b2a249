"""Registry of all batch and streaming jobs, keyed by job name."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame

from wattledger.jobs import (
    attribution,
    calculation,
    collection,
    power_files,
    quality,
    recalculation,
    warehouse,
)
from wattledger.sources.estate import Estate
from wattledger.streaming import appends, collector, energy, health, pairs

JOBS: dict[str, Callable[..., DataFrame]] = {
    "refresh-poll-targets": collection.refresh_poll_targets,
    "update-host-registry": collection.update_host_registry,
    "collect-power": collection.collect_power,
    "record-poll-failures": collection.record_poll_failures,
    "convert-power-json": power_files.convert_power_json,
    "load-power-csv": power_files.load_power_csv,
    "import-warehouse-tables": warehouse.import_warehouse_tables,
    "validate-inputs": quality.validate_inputs,
    "quarantine-readings": quality.quarantine_readings,
    "calculate-emissions": calculation.calculate_emissions,
    "calculate-day": calculation.calculate_day,
    "recalibrate-emissions": calculation.recalibrate_emissions,
    "publish-footprint-report": calculation.publish_footprint_report,
    "publish-service-report": calculation.publish_service_report,
    "responses-to-emissions": recalculation.responses_to_emissions,
    "restate-late-readings": recalculation.restate_late_readings,
    "attribute-to-applications": attribution.attribute_to_applications,
    "upsert-utilisation": attribution.upsert_utilisation,
    "calibrate-power-curve": attribution.calibrate_power_curve,
    "stream-power-collection": collector.stream_power_collection,
    "stream-power-readings": appends.stream_power_readings,
    "stream-active-readings": appends.stream_active_readings,
    "stream-daily-power": energy.stream_daily_power,
    "stream-host-energy": energy.stream_host_energy,
    "stream-site-hours": energy.stream_site_hours,
    "stream-reporting-sessions": health.stream_reporting_sessions,
    "stream-poll-alerts": health.stream_poll_alerts,
    "stream-power-cpu-pairs": pairs.stream_power_cpu_pairs,
}


class UnknownJobError(ValueError):
    """Raised when no job is registered under the given name."""


def run_job(name: str, estate: Estate, output: str, **options: Any) -> DataFrame:
    """Run the named job and return its main table. Raise `UnknownJobError` for an unknown name."""
    if name not in JOBS:
        raise UnknownJobError(
            f"no job is called {name!r}; choose from {', '.join(JOBS)}"
        )
    return JOBS[name](estate, output, **options)
