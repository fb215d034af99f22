"""Spark ML models, each trained and evaluated on a chronological train/test split."""
