"""Source table readers and utilities for storing, staging and exporting results."""
