"""Analyses of who knows and lists whom, over the whole network at once."""
