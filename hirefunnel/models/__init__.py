"""Models trained on Spark, stored as tables, and evaluated against a simple baseline on held-out days."""
