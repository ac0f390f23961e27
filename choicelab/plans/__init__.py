"""Complete jobs: each reads a folder of tables and returns (or writes) a result."""
