"""Sources and sinks: input tables, index pages, XML feeds, stored tables and exports."""
