"""Build the inputs for the headroom check and the consolidation plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from wattledger.functions.power import daily_mwh
from wattledger.operators import consolidation
from wattledger.operators.energy import get_plausible_watts
from wattledger.plans import attribution
from wattledger.session import materialise
from wattledger.sources.estate import Estate


def build_host_headroom(estate: Estate, usable_fraction: float = 0.8) -> DataFrame:
    """Return every host-day with its VM demand, usable capacity and lock status."""
    hosts = attribution.build_rated_host_energy(estate)
    return _with_headroom(estate, hosts, _build_vm_demands(estate), usable_fraction)


def build_consolidation_plan(estate: Estate, usable_fraction: float = 0.8) -> DataFrame:
    """Build the consolidation plan for every cluster and day.

    Host energy is the mean measured power extrapolated to 24 hours where plausible, otherwise the
    rated estimate. Summing intervals would overstate the savings for an over-polled host.
    """
    energy_mwh = coalesce(daily_mwh(get_plausible_watts()), "energy_mwh")
    host_energy = attribution.build_hosts_with_readings(estate).withColumn(
        "energy_mwh", energy_mwh
    )
    demands = materialise(_build_vm_demands(estate))
    hosts = _with_headroom(estate, host_energy, demands, usable_fraction)
    # Add the savings columns last so they are not carried through the headroom joins.
    hosts_with_savings = consolidation.with_idle_energy_savings(
        hosts, estate["meters"], estate["factors"]
    )
    return consolidation.consolidation_plan(hosts_with_savings, demands)


def _build_vm_demands(estate: Estate) -> DataFrame:
    return consolidation.compute_vm_demands(
        attribution.build_vms_with_load(estate), estate["vm_specs"]
    )


def _with_headroom(
    estate: Estate, hosts: DataFrame, demands: DataFrame, usable_fraction: float
) -> DataFrame:
    specs = estate["hardware_specs"]
    instances = estate["app_instances"]
    return consolidation.with_headroom(
        hosts, demands, specs, instances, usable_fraction
    )
