"""Customer analyses beyond the top five: rankings, accounts and failure rate trends."""
