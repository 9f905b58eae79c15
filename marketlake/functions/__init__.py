"""Column-expression helpers. Everything here stays inside Spark's JVM expressions."""
