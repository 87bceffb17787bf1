"""Data sources and sinks: tables, CSV files, web pages, remote sites and the catalog."""
