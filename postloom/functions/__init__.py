"""Row-level column expressions evaluated in the JVM."""
