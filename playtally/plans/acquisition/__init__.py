"""Player acquisition, retention and lifetime value queries."""
