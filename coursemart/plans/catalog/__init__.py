"""The course catalog and the topic tree."""
