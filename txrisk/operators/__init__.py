"""DataFrame-to-DataFrame transformations that depend only on columns, not on paths or topics."""
