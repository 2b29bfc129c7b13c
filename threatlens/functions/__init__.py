"""Column-level building blocks: schemas, event-time parsing, summary metrics, JSON codec."""
