"""Structured Streaming jobs: offer scoring, running offer statistics, offers against market rents, latest-listing upserts."""
