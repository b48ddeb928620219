"""DataFrame-to-DataFrame building blocks of the landing, silver and gold layers."""
