"""Seed data for a new warehouse."""

# Standard element types: (name, description).
ELEMENT_TYPES = [
    ("text", "Material to read"),
    ("image", "A picture or diagram"),
    ("animation", "An animated illustration"),
    ("video", "A recording to watch"),
    ("audio", "A recording to listen to"),
    ("test", "Closed questions that are scored"),
    ("open_form", "A question with a free answer"),
]

# Seed topics: (name, parent name, description).
TOPICS = [
    ("Hadoop", None, "Storing and processing data on clusters of ordinary machines"),
    ("HDFS", "Hadoop", "Files kept as replicated blocks across a cluster"),
    ("MapReduce", "Hadoop", "Batch jobs as a map, a shuffle and a reduce"),
    ("YARN", "Hadoop", "Sharing a cluster's memory and cores among applications"),
    ("HBase", "Hadoop", "Wide tables with fast reads and writes by key"),
    ("Hive", "Hadoop", "Querying the files of a cluster with SQL"),
    ("Python", None, "Writing programs and scripts in Python"),
    ("SQL", None, "Asking questions of relational tables"),
    ("Machine Learning", None, "Models that are fitted to examples"),
    ("Data Science", None, "From raw observations to sound conclusions"),
    ("Big Data", None, "Working with more data than one machine holds"),
]

# Seed courses: (name, is_active, description).
COURSES = [
    (
        "Hadoop Fundamentals",
        True,
        "Set up a small cluster and run your first jobs on it",
    ),
    ("Advanced Hadoop", True, "Tune, secure and operate clusters in production"),
    ("Big Data Analytics", True, "Turn very large tables into reports"),
    ("Data Science with Python", True, "Explore, model and plot data in notebooks"),
    ("SQL for Data Analysis", True, "Joins, grouping and windows for analysts"),
    ("Machine Learning Basics", False, "Fit, test and compare your first models"),
]
