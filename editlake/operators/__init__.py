"""DataFrame -> DataFrame operators of the load path and the reports."""
