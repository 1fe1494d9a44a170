"""Readers for stored tables, CSV exports and workbooks."""
