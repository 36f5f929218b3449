"""DataFrame-to-DataFrame building blocks.

- ``ledger``: posted-line filter, date-key calendar, the ledger star and the budget join.
- ``windows``: hot-key-safe running sums, lags, trailing means and ranks, and calendar-month windows.
- ``datasets``: the finance, risk and operations dataset builders.
- ``measures``: declared aggregation rules, grain-safe joins, level measures, hierarchies, budgets.
- ``security``: roles, principals, entitlements, visibility counts and bag comparisons.
- ``reconcile``: counts, totals, measure profiles, dimension checks, freshness, gaps, join integrity.
- ``catalog`` and ``inventory``: legacy catalog and report-inventory analytics.
"""
