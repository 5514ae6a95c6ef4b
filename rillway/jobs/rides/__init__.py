"""Jobs that process taxi ride positions from a message broker."""
