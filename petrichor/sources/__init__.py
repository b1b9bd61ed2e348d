"""Table readers, landed-file parsers and table stores."""
