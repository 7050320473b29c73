"""Column expressions: calendar slices, lenient numbers, grid snapping and labels, text rules."""
