"""The warehouse models: staging, dimensions, the transaction fact table and the marts."""
