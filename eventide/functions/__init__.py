"""Column-level building blocks shared by the operators. All are built-in Spark expressions."""
