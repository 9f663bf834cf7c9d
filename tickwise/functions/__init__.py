"""Column expressions shared by the operators: decoding, rounding, time and display text."""
