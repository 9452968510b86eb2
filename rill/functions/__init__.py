"""Column expressions shared by the jobs: tokenizing, parsing, decoding."""
