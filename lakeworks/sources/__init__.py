"""Readers and writers for the raw tables and the table layouts the jobs store."""
