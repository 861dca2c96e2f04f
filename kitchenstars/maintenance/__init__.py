"""Table maintenance jobs: repairs, merges, history tables and dimension tables."""

from kitchenstars.maintenance.changes import fact_change_feed
from kitchenstars.maintenance.compaction import compact_order_lines
from kitchenstars.maintenance.daily_counts import sink_replace, sink_replace_from_date
from kitchenstars.maintenance.dimensions import dim_branch_name_history, dim_product
from kitchenstars.maintenance.export import export_fact_tables
from kitchenstars.maintenance.latest_ratings import upsert_latest_rating
from kitchenstars.maintenance.repair import repair_late_dates
from kitchenstars.maintenance.run_history import fact_run_history

__all__ = [
    "compact_order_lines",
    "dim_branch_name_history",
    "dim_product",
    "export_fact_tables",
    "fact_change_feed",
    "fact_run_history",
    "repair_late_dates",
    "sink_replace",
    "sink_replace_from_date",
    "upsert_latest_rating",
]
