"""DataFrame -> DataFrame operators of the jobs; each works on tables and, where
Spark allows, on streams."""
