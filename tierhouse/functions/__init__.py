"""Column expressions shared by the operators, jobs and measures. All of them run in the JVM."""
