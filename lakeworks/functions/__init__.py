"""Column-expression builders shared by the jobs; all of them stay inside the JVM."""
