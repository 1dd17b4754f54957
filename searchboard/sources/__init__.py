"""Sources: broker records (batch and stream), stored result tables, log files."""
