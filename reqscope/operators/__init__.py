"""DataFrame-to-DataFrame transforms over messages, request rows and reports."""
