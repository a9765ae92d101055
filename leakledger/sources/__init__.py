"""Sources and sinks: the stored tables, the raw page store and the notice store."""
