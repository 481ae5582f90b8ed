"""rollbook: class-group and attendance reporting on Spark.

The package turns a school's operational tables (class groups, memberships, scheduled
sessions and per-session attendance records) into the reports its care team works from:
active groups with their headcount and customer-care milestone, students on a current run
of absences, and a dated history of the daily absence report. Stored HTML result pages of
the school's web SQL consoles can be read as a source too.

Layout:

* ``sources``   typed readers for the source tables, stored console pages, saved SQL, JDBC
* ``functions`` column expressions: run clock, milestone rules, strict casts, HTML text
* ``operators`` reusable DataFrame operators (trailing runs, merges)
* ``plans``     the reports and data-quality jobs, each a lazy DataFrame plan
* ``sinks``     snapshots, history tables and the shared work folder
* ``streaming`` Structured Streaming versions of the incremental reports
* ``models``    a Spark ML model of absence risk
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
