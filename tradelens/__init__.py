"""Bilateral trade analytics on Spark.

The package turns a fact table of exporter -> importer -> product flows and a
table of median incomes into the analyses a trade team reports on: partner
totals, export/import ratios, export baskets, sector shares, revealed
comparative advantage, economic complexity and chart-ready tables.

Layout:

* ``sources``   -- reading and conforming the stored tables, CSV ingestion,
  snapshot tables that a rerun replaces without deleting anything.
* ``functions`` -- column expressions shared by the analyses (safe ratios,
  rounding, logs, colour-scale positions).
* ``operators`` -- the analyses themselves, each a ``DataFrame -> DataFrame``
  function that adds to the logical plan and never collects.
* ``plans``     -- end-to-end jobs that read a table folder, run an analysis
  and, where asked, store the result (refresh jobs, store merges).
* ``streaming`` -- Structured Streaming versions of the loads and totals.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
