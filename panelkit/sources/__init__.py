"""Reading deliveries and companion inputs; writing exports and stored tables."""

from panelkit.sources.feeds import read_population_estimates, read_updates
from panelkit.sources.panel import (
    OPTIONAL_COLUMNS,
    PANEL_COLUMNS,
    REQUIRED_COLUMNS,
    MissingColumnsError,
    check_columns,
    load_panel,
    normalize_panel,
    read_delivery,
)
from panelkit.sources.store import (
    ensure_checkpoint_dir,
    fresh_dir,
    read_csv,
    shared_dir,
    store_table,
    write_csv,
    write_table,
)

__all__ = [
    "OPTIONAL_COLUMNS",
    "PANEL_COLUMNS",
    "REQUIRED_COLUMNS",
    "MissingColumnsError",
    "check_columns",
    "ensure_checkpoint_dir",
    "fresh_dir",
    "load_panel",
    "normalize_panel",
    "read_csv",
    "read_delivery",
    "read_population_estimates",
    "read_updates",
    "shared_dir",
    "store_table",
    "write_csv",
    "write_table",
]
