"""Build the inputs for the models that relate CPU utilisation to power."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.operators import disaggregation, hosts, power_models, temporal
from wattledger.operators.keys import SERVER_DAY_KEY
from wattledger.operators.relational import lookup_join
from wattledger.plans import attribution
from wattledger.sources.estate import Estate


def aligned_pairs(estate: Estate) -> DataFrame:
    """Join each power reading to its server's most recent CPU sample."""
    power_points = temporal.select_power_points(estate["readings"])
    return temporal.as_of_join(
        power_points, temporal.select_load_points(estate["cpu_samples"])
    )


def build_training_pairs(estate: Estate) -> DataFrame:
    """Return aligned pairs that are plausible for their host, with its type, model and rating."""
    return power_models.filter_training_pairs(
        aligned_pairs(estate), attribution.rated_hosts(estate)
    )


def build_vm_power(estate: Estate) -> DataFrame:
    """Disaggregate measured host power into learned VM shares, with the host's site and cluster."""
    inputs = (
        estate[name] for name in ("readings", "vms", "cpu_samples", "guest_samples")
    )
    vm_power = disaggregation.disaggregate_power(*inputs)
    unique_hosts = hosts.deduplicate_hosts(estate["servers"])
    return lookup_join(
        vm_power,
        unique_hosts.select(*SERVER_DAY_KEY, "datacenter", "clustername"),
        SERVER_DAY_KEY,
    )
