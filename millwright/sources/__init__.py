"""Sources and sinks: raw logs, the versioned table store, CSV extracts, JDBC and workbooks."""
