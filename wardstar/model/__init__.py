"""Table definitions and business rules shared by all jobs."""
