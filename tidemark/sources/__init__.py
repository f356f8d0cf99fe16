"""Readers: the landed change log, raw topic records and table extracts."""
