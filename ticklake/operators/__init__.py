"""DataFrame -> DataFrame operators; none of them starts a query or collects rows."""
