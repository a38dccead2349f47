"""Column expressions for keys, URLs, text conversions, labels and HTML selectors."""
