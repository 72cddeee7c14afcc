"""courtline: basketball statistics analytics and feature jobs on Spark.

The package turns landed basketball API data (paged JSON fetches, flat
box-score exports, a team list, prediction requests) into clean tables,
league reports, time-ordered team and player features and a small
player-statistic regressor. Every job is a composition of DataFrame
operations, so Catalyst plans it and the cluster partitions it.

Layout:
    sources/    reading landed tables, page envelopes, CSV import/export
    functions/  column expressions (lenient numbers, clock minutes, names, calendar)
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      the jobs: ingest, games, team form, box scores, players, history, models
    streaming/  incremental versions of ingest and the league tables
"""

__version__ = "0.1.0"
