"""Named jobs over the Parquet tables of a data folder, each a function of (spark, data_dir)."""
