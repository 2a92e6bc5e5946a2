"""Landing-table readers, payload validation and flattening, feeds and sinks."""
