"""Jobs that process daily weather reports."""
