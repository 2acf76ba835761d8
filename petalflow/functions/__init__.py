"""Column-level building blocks shared by the jobs (all JVM-side expressions)."""
