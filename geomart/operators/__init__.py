"""DataFrame-to-DataFrame operators: dedup, conforming, spatial join, marts,
reports, profiles and statistics."""
