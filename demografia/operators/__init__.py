"""DataFrame-to-DataFrame building blocks over the register's tables."""
