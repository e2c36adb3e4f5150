"""Readers and writers: input tables, batch files, lookups and the silver layer."""
