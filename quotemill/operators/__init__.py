"""General-purpose DataFrame operators that Spark lacks or can only run in a single task."""
