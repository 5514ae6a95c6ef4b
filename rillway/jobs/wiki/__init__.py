"""Jobs that process a JSON export of wiki edits."""
