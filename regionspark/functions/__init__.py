"""Column expressions shared by the readers, filters and layout steps."""
