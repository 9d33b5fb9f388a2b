"""Transformations of trades, trade archives and price bars."""
