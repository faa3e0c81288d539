"""Readers and writers for raw feeds, warehouse tables, staged files and the serving database."""
