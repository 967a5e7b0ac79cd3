"""End-to-end jobs over a folder of source tables, with their reference SQL in ``sql/``."""
