"""Column expressions: names, wall-clock times, strict parsing, labels and report measures."""
