"""Decision-support SQL reports over a star schema of orders and line items."""
