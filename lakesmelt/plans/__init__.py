"""Data jobs and reports, organised by domain."""
