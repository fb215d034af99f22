"""Checks that reconcile stored tables with their sources. Failures are returned, not raised."""
