"""DataFrame operators over log lines, broker records and stored tables."""
