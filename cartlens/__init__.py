"""cartlens: grocery basket analytics on Apache Spark.

The library computes catalogue, order and basket reports over five tables
(departments, aisles, products, orders and order lines).  Every report is a
function from DataFrames to a DataFrame built from Spark's own operators, so
Catalyst prunes columns, pushes filters into the scan and picks the join
strategy, and the same code runs on a laptop or on a cluster.
"""

__all__ = ["schemas"]
