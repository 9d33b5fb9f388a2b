"""Transformations of dump lines, articles and their words."""
