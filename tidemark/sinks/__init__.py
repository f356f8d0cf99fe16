"""Writers: hourly landing of records and numbered commits of a replica."""
