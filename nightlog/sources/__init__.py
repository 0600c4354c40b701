"""Readers: archive tables, CSV export shards, text files and the catalog."""
from nightlog.sources.tables import read_table, run_folder, work_root

__all__ = [ "read_table", "run_folder", "work_root"]
