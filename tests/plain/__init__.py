"""Pure-Python brute-force reference implementations that share no code with the library under test."""
