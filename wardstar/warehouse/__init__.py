"""The warehouse and the transformations that build its tables from the sources."""
