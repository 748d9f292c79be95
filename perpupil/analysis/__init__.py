"""Statewide analyses of the pipeline output, and models that suggest missing mapping sheet entries."""
