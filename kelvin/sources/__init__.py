"""Readers for the sensor tables, text files, CSV tables and message topics."""
