"""Jobs that process completed taxi trips and traffic readings."""
