"""End-to-end report jobs that read input files and publish a Parquet directory."""
