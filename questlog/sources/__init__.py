"""Readers for the request log, the event log and the item catalogues."""
