"""Sources and sinks: raw feeds, silver tables and warehouse storage."""
