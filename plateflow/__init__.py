"""plateflow: a food-delivery back office expressed as Spark DataFrame jobs.

Reports over restaurants, menus, customers, drivers and orders; bulk order
intake, pricing, status tracking, dispatch and settlement; table upkeep and
integrity checks; and Structured Streaming versions of the live feeds.

Every operator is a function from DataFrames (plus plain parameters) to a
DataFrame, so Catalyst sees one declarative plan.  Jobs in
``plateflow.plans`` read a folder of stored tables and run operators with
the parameters of a standard run.
"""

__version__ = "0.1.0"
