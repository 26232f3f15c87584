"""Batch jobs. Each publishes its results atomically, so an interrupted job can simply be rerun."""
