"""DataFrame operators: validation, routing, book versions, quotes and reports."""
