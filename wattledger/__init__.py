"""Data-centre energy and Scope 2 carbon accounting on Apache Spark."""

from wattledger.days import ALL_DAYS, Days
from wattledger.sources.estate import Estate

__all__ = ["ALL_DAYS", "Days", "Estate"]
