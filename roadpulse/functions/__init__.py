"""Column expressions shared by the jobs: parsing, calendar parts, geometry, text."""
