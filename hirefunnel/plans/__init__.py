"""Batch jobs that write data: publishing, warehouse loads and table maintenance."""
