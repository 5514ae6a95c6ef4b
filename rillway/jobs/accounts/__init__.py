"""Customer account jobs: change data capture, contact lists, tokenization and database copies."""
