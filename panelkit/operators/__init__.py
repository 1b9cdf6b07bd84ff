"""DataFrame-to-DataFrame operators over the normalised panel and its companion inputs.

- `filters`: default view, period, state, label and quadrant filters, and one selection of them for all reports.
- `growth`: per-area endpoints, growth table, rankings, percent table, scatter points, focus lookup.
- `trends`: labelled quarterly series, index bases, population overlay, trends table.
- `reports`: overview, filter choices, preview, explorer, top areas, per-capita values.
- `quality`: quarantine split, validation checks, repeated periods, ambiguous codes and names, coverage.
- `rollups`: state and quarter rollups, yearly change, quadrant counts by state or kind, approximations.
- `updates`: feed de-duplication, winners, merging, revision impact and history, growth after merging.
- `population`: newest estimate vintage, refreshed panel and growth, vintage conflicts.
- `components`, `forecast`, `clusters`, `anomalies`: code/name components, trend forecast and backtest,
  growth-profile clusters, implausible-range flags.
- `series`: chained state indices, seasonal patterns, turning points.
- `ordering`: positions over a total order, top-k and per-group top-k without single-task steps.
"""
