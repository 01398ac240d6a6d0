"""Readers and writers for landing files, exports, warehouse tables and the raw data archive."""
