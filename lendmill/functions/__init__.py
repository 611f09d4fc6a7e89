"""Column expressions shared by the jobs. They use only built-in Spark functions and run entirely in the JVM."""
