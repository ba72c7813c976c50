"""Readers for the inputs: Parquet tables, a relational database and folders of workbooks."""
