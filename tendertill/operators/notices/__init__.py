"""Operators for tender notices and labelled notice pairs."""
