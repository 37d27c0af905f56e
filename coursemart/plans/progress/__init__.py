"""Current student progress and its indexes."""
