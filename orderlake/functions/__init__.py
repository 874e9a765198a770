"""Column expressions shared by all operators: parsing, keys, money, calendar."""
