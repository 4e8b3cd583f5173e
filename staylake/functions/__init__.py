"""Column expressions shared by the layers: rounding, clocks, rules."""
