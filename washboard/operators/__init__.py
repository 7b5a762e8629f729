"""DataFrame -> DataFrame operators: filters, reports, matching, cleaning."""
