"""Column expressions: every helper maps Columns to a Column and stays JVM-side."""
