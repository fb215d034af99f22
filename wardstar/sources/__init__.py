"""Read extracts and change feeds, publish tables, and generate synthetic data at scale."""
