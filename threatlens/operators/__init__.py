"""DataFrame -> DataFrame operators: ingest decoding, windowed summaries, ordered frames, table upkeep."""
