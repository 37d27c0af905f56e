"""Statistical models of students, tests and courses."""
