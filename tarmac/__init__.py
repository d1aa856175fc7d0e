"""tarmac: flight-booking analytics on Apache Spark.

Raw deliveries of customers, customer groups, airplanes, airplane models,
trips and bookings become enriched order, trip and fleet tables, customer
spend and loyalty tiers, a gap-free daily series of operations and rolling
revenue, marts for reporting, incremental upserts and data-quality checks.

Every transform is a function over DataFrames built from Spark's own
operators, so Catalyst plans the whole job and the work is spread over the
cluster.
"""

from tarmac.config import RunParams

__all__ = ["RunParams"]
__version__ = "0.1.0"
