"""ledgerlens: governed reporting datasets, row-level security and reconciliation on Spark.

The library builds the finance, risk and operations reporting datasets from a
warehouse's star schemas, applies the business rules that reports rely on
(fiscal calendar, aging, budget variance, hierarchies), filters rows by
security role or user, and reconciles a governed dataset against its source
(row counts, totals, dimension values and the rows each role can see).

Everything is an ordinary lazy DataFrame transformation, so Catalyst plans it
and Spark runs it on however many executors the cluster has.

Layout:

- ``sources``: declared table schemas, the warehouse reader and the sinks.
- ``functions``: Column-level business rules.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: the named reporting and validation jobs, each ``(spark, base_dir)``.
- ``streaming``: the incremental ledger load.
"""

__version__ = "0.1.0"
