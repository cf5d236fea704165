"""Data splitting, training, comparison, persistence and serving for the spend models."""
