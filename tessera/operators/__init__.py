"""DataFrame-to-DataFrame operators on cells, rows, messages, key-value
stores and text, plus hooks for user functions."""
