"""Reusable DataFrame transformations. None of them writes data."""
