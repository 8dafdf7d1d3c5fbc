"""Jobs. Each public job is a function ``(spark, folder) -> DataFrame`` reading the
tables of ``folder``; the DataFrame-level building blocks they share sit beside them."""
