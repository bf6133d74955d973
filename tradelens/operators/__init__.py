"""The analyses, each a lazy ``DataFrame -> DataFrame`` function.

``partners`` (one country and its partners), ``baskets`` (product shares),
``specialization`` (sector shares, revealed comparative advantage),
``totals`` (world-level totals), ``charts`` (chart-ready tables and page
datasets), ``complexity`` (economic complexity on the specialisation matrix),
``similarity`` (basket similarity and peer groups), ``income`` (income gaps
and the income model), ``countries`` (one name per country across sources),
``development`` (income and new products beside complexity), ``vintages``
(totals as known at each year's end), ``quality`` (data-quality checks), ``approx``
(sketch-based aggregates). Each takes the conformed trade table from
:func:`tradelens.sources.tables.scan_trade` and, where needed, the income
table from :func:`tradelens.sources.tables.scan_income`.
"""
