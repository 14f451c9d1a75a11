"""Incremental processing of file landings in landing order."""
