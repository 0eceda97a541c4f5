"""Incremental versions of the arrival cleansing, the per-day arrival counts and the flight fact."""
