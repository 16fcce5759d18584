"""DataFrame-to-DataFrame operators on reports, tracks and encounters."""
