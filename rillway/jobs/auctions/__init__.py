"""Jobs that process an auction site's persons, auctions and bids."""
