"""Operators on till exports, bill lines and retail master data."""
