"""Tables and intermediate results on the shared file system. Every write is safe to retry."""
