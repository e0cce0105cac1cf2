"""Readers and writers for warehouses, table directories, extracts and the run log."""
