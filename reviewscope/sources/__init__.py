"""Readers and writers for review CSVs, raw export records and histogram folders."""
