"""Readers for the job's input tables and the Parquet/CSV sinks."""
