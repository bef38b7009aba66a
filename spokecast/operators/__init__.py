"""Table-agnostic DataFrame operators and pipeline stages, parameterized by column name."""
