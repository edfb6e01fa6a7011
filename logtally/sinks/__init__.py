"""Writers for the jobs' outputs: stats documents, download facts and Parquet tables."""
