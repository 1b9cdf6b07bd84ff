"""Ready-made reports: functions of (spark, data_dir) over a folder of input tables.

The folder holds `debt_panel`, `debt_updates` and `population_estimates` as
Parquet.  Modules group the reports by page: `overview`, `growth`, `trends`,
`quality`, `rollups`, `updates` (feed and population), `analysis` and
`streams`.  Reports with an exact answer carry DuckDB reference SQL as a
module constant named after the report.
"""
