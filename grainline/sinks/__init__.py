"""Writers: versioned tables, the partitioned slice store, clustered tables, CSV and JSON landings."""
