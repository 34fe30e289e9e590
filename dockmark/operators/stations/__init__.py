"""Parsing, validation and analysis of bike-station readings."""
