"""Readers and writers for input tables, CSV exports, stored tables and scratch space."""
