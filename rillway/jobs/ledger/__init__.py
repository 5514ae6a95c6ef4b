"""Jobs on nested transaction records from a public cryptocurrency ledger."""
