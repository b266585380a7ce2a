"""DataFrame -> DataFrame operators of the lakehouse and its reports."""
