"""Column expressions: exact decimal arithmetic, kinematics and formulas."""
