"""Table-in, table-out jobs over the play log, catalogue and customer list."""
