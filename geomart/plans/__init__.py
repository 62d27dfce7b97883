"""Builds that compose operators into stored silver and gold tables."""
