"""Whole jobs composed from the operators: batch replication, catalog upkeep, audits."""
