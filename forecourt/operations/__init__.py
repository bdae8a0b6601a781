"""The six manually maintained operational logs and their reports."""
