"""recenseo: small-area census analytics on Spark.

Reads raw census extracts (all-text CSV or Parquet), builds a
validated model of one municipality (or of every one) with territory,
population, income, sanitation and literacy tables, and produces quality
checks and reports on density, income inequality, sewerage coverage and
social vulnerability. Every step is a DataFrame transformation that Spark
plans and distributes.

Layout:
    functions/  column helpers (parsing, defaults, keys, rounding, report aggregates)
    operators/  relational blocks (filters, joins, aggregations, ordering, unions, constraints)
    sources/    CSV reader, staging and model tables, CSV exports, output folders
    plans/      the model, quality checks, reports and the full refresh
    jobs.py     ready-to-run jobs taking (spark, folder of raw extracts)
    session.py  recommended Spark settings (adaptive execution, skew joins)
"""

from recenseo.specs import DEFAULT_MUNICIPALITY

__all__ = ["DEFAULT_MUNICIPALITY"]
