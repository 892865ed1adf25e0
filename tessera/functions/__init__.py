"""Column expressions: tile grid arithmetic, cell arrays and colours."""
