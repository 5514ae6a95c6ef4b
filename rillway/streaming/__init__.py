"""Structured Streaming building blocks: sources, exactly-once tables, joins, panes and keyed state."""
