"""Jobs on a site event log with timezone-naive timestamps."""
