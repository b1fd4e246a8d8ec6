"""DataFrame -> DataFrame building blocks grouped by concern."""
