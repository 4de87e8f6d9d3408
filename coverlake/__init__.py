"""coverlake: employee-benefits analytics on Spark.

Coverage gaps, claim-cost spikes, roster reconciliation and an incremental
employee ETL, written as DataFrame operators that Catalyst plans and that
partition by employer key, so they run the same way on a laptop and on a
large cluster.
"""

__version__ = "0.1.0"
