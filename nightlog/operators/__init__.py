"""DataFrame -> DataFrame transformations. None of them collects data to the
driver; all are built from Spark's built-in expressions unless noted."""
