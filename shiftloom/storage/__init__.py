"""Output Parquet tables on shared storage, durable across retries and restarts."""
