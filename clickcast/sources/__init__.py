"""Sources and sinks: tables, the impression schema, JSON lines, CSV and model folders."""
