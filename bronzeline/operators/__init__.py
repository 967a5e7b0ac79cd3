"""DataFrame transforms.

``normalize`` (headers and casts), ``lineage`` (row numbers, hashes, lineage
columns), ``tables`` (append, overwrite, upsert, compaction), ``incremental``
(bookmarks, net changes, change rows), ``catalog`` (source planning and state),
``audit`` (run and pipeline logs), ``nested`` (JSON pages) and ``silver``
(typed Silver and Gold shapes).
"""
