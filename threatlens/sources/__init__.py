"""Sources and sinks: the event topic (or its file stand-in), raw and summary tables, batch files."""
