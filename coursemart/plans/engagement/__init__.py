"""Student engagement metrics: cohorts, enrollments, assessments and study habits."""
