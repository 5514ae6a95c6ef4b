"""Jobs on flight on-time reports."""
