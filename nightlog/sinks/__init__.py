"""Writers: Parquet datasets, partitioned archives, text files and tables."""
