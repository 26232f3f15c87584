"""DataFrame transformations that process all projects at once.

Data can be heavily skewed by project, so no operator sends all of a project's rows to one task.
Windows are partitioned by row block (see ``ordering``) or by groups whose size is bounded by the
calendar or a fixed layout, and joins on potentially skewed keys use ``relational.lookup_join``.
"""
