"""Column expressions shared by the operators (all JVM-side except ``sparse_vector``)."""
