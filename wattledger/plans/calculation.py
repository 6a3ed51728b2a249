"""The daily calculation: compute each workload's emissions from readings and inventory.

Inputs are not deduplicated, so duplicate rows and keys fan out in joins. See `plans.attribution`
for the method that cleans the inputs and conserves energy. The optional `curve` is a table of
`learned_pf` by equipment `type` and `upper_bound` that overrides those steps of the standard curve.
With `keep_standard`, the standard curve's results are also returned in `standard_` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattledger.operators import allocation, emissions, energy, overheads, telemetry
from wattledger.operators.variants import get_variant_prefixes
from wattledger.session import materialise_all
from wattledger.sources.estate import Estate


def server_energy(
    estate: Estate, curve: DataFrame | None = None, keep_standard: bool = False
) -> DataFrame:
    """Compute the measured or rated energy of every inventory row."""
    daily_power = telemetry.aggregate_daily_power(estate["readings"])
    servers = estate["servers"]
    utilisation = estate["utilisation"]
    return energy.server_energy(servers, daily_power, utilisation, curve, keep_standard)


def vm_weights(
    estate: Estate, curve: DataFrame | None = None, keep_standard: bool = False
) -> DataFrame:
    """Return every VM row with its host's cluster and its allocation weight."""
    vms_with_cluster = allocation.attach_cluster(estate["vms"], estate["servers"])
    weighted_vms = allocation.compute_vm_weights(
        vms_with_cluster, estate["utilisation"], curve, keep_standard
    )
    weight_cols = (
        f"{prefix}weight" for prefix in get_variant_prefixes(weighted_vms, "weight")
    )
    return weighted_vms.select(
        "period",
        "servername",
        "vm_name",
        "cpu_cores",
        "clustername",
        "cpu_util",
        "pf",
        *weight_cols,
    )


def build_server_energy_and_weights(
    estate: Estate, curve: DataFrame | None = None, keep_standard: bool = False
) -> list[DataFrame]:
    """Materialise server energy and VM weights so downstream steps do not recompute them."""
    return materialise_all(
        server_energy(estate, curve, keep_standard),
        vm_weights(estate, curve, keep_standard),
    )


def compute_emissions(
    estate: Estate, workloads: DataFrame, overhead_pools: DataFrame
) -> DataFrame:
    """Allocate the overhead pools to workloads and compute their emissions."""
    allocated = overheads.allocate_overheads(workloads, overhead_pools)
    return emissions.compute_national_emissions(allocated, estate["factors"])


def workload_emissions(
    estate: Estate, curve: DataFrame | None = None, keep_standard: bool = False
) -> DataFrame:
    """Run the full calculation without writing intermediate tables. Readings are scanned once."""
    servers, weights = build_server_energy_and_weights(estate, curve, keep_standard)
    rated_power_shares = overheads.rated_power_split(estate["servers"])
    return compute_emissions(
        estate,
        allocation.allocate_cluster_energy(servers, weights),
        overheads.overhead_pools(estate["meters"], servers, rated_power_shares),
    )
