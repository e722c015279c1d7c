"""Column functions: text rendering, vector math and formatting."""
