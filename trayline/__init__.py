"""trayline: order, stock and loyalty analytics for a campus cafeteria, on Spark.

The package turns the cafeteria's state tables (accounts, menu, stock,
recipes, orders and their lines) and its command logs (checkouts, status
changes, admin commands, cart taps, sign-ins) into reports, validated state
changes and event feeds.  Every operator is a function from DataFrames to
DataFrames; jobs in ``trayline.plans`` read the tables from a folder, run the
operators and write new snapshots.
"""

from trayline.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
