"""Reading and writing the stored tables, the feed pages and the archive."""
