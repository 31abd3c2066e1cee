"""Data sources and sinks: Parquet directories, topics, Cassandra and relational databases."""
