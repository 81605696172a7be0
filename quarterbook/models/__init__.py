"""The warehouse models: staging, facts, dimensions and their histories."""
