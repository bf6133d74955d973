"""End-to-end jobs: run an analysis on a table folder, refresh stored page
datasets, load releases and merge revisions into the trade store."""
