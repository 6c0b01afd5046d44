"""Billing and workforce analytics on Spark.

Cleans and unifies vendor invoice lines, replays invoice feeds into a master,
reconciles headers against lines and payments against their details, keeps
versioned workforce dimensions, and reports on shifts, schedules, pay and
billing. Every job is a DataFrame-to-DataFrame transformation built from
Spark SQL expressions, so Catalyst plans it and the work spreads over the
cluster.
"""

__version__ = "0.1.0"
