"""Sources and sinks: stored tables, place lists, the fetch job and the table catalog."""
