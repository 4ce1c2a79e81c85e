"""Readers and writers: tables, the click topic, spool folders and the registry."""
