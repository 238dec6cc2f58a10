"""DataFrame operators: ``DataFrame -> DataFrame`` functions taking column names."""
