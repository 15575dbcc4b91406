"""Customer pipeline, from the CSV export to the revenue summary."""
