"""DataFrame -> DataFrame operators of the risk pipeline, all keyed by company."""
