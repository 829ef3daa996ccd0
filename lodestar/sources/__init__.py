"""Sources and sinks: typed table scans, CSV, stored web pages, text sinks, versioned stores."""
