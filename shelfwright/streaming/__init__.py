"""Streaming jobs. Each streams a table's files, maintains its result in a stored table, and returns it.

Data may arrive arbitrarily late, so no watermark could bound a state store. The jobs therefore keep their
state in stored tables on shared storage and touch only the keys in the current micro-batch. Given the same
``work_dir``, a job resumes where it stopped, and its result does not depend on batch boundaries.
"""
