"""Readers: Parquet event logs, text folders, delimited logs, web-server lines
and message-bus records."""
