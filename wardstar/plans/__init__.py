"""Job entry points for a scheduler: full, strict and nightly loads, and a rebuild."""
