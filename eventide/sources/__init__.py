"""Table readers, landed-text parsers, codecs and sinks."""
