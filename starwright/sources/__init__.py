"""Reading and writing feeds, CSV files and warehouse snapshots."""
