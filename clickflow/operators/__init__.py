"""DataFrame -> DataFrame operators; each accepts a batch table or a stream."""
