"""Reusable DataFrame transforms: decoding, flattening, calendars, skew-aware joins and ranking."""
