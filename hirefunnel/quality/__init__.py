"""Data quality audits for the topic, the events, the job dimension and the warehouse."""
