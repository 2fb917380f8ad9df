"""Column functions shared by the operators, and SQL registration of named functions."""
