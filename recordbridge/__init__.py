"""recordbridge: ERP record migration, repair, audit and reporting on Spark.

Every operator takes DataFrames and returns DataFrames. Jobs that must
persist results (crosswalks, patches, migrated rows) write them under the
shared folder named by the session's ``spark.checkpoint.dir`` and read
them back, so later stages never recompute earlier ones.
"""

__version__ = "0.1.0"
